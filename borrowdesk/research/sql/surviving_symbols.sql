-- Takeover chains walked backwards from their ends. Whatever is not reached leads into a loop.
WITH RECURSIVE names AS (SELECT symbol, min(merged_into) AS successor FROM stock_universe GROUP BY symbol),
walk (symbol, final_symbol, hop_count, known) AS (
    FROM (
        SELECT symbol, symbol, 0, true FROM names WHERE successor IS NULL
        UNION
        SELECT successor, successor, 0, false FROM names WHERE successor NOT IN (SELECT symbol FROM names)
    )
    UNION ALL
    SELECT names.symbol, final_symbol, hop_count + 1, known FROM walk JOIN names ON names.successor = walk.symbol
)
SELECT symbol, final_symbol, hop_count,
    CASE WHEN hop_count = 0 THEN 'unchanged' WHEN known THEN 'merged' WHEN NOT known THEN 'unknown' ELSE 'loop' END
        AS status
FROM names LEFT JOIN walk USING (symbol)
