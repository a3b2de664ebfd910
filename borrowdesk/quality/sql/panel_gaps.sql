-- Runs of missing days in the expected grid.
-- uses: expected_grid
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY symbol ORDER BY date) AS gap
    FROM expected_grid
    WHERE NOT reported
)
GROUP BY symbol, gap
