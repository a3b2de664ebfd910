-- Each linked name with the least name that it can reach.
-- uses: comoving_pairs, latest_snapshot
WITH RECURSIVE links AS (
    SELECT symbol_a AS symbol, symbol_b AS other FROM comoving_pairs
    UNION ALL
    SELECT symbol_b, symbol_a FROM comoving_pairs
),
reach (symbol, reached) AS (
    SELECT symbol, symbol FROM links
    UNION
    SELECT reach.symbol, links.other FROM reach JOIN links ON links.symbol = reach.reached
)
SELECT symbol, group_symbol, count(*) OVER members AS group_size, link_count,
    count(*) FILTER (hard_to_borrow_flag) OVER members AS group_htb_names
FROM (SELECT symbol, min(reached) AS group_symbol FROM reach GROUP BY symbol)
JOIN (SELECT symbol, count(*) AS link_count FROM links GROUP BY symbol) USING (symbol)
LEFT JOIN latest_snapshot USING (symbol)
WINDOW members AS (PARTITION BY group_symbol)
