-- Disagreements between the cleaned feed and the universe.
-- uses: clean_feed
SELECT symbol, 'unknown_symbol' AS issue, count(*) AS occurrences
FROM clean_feed ANTI JOIN stock_universe USING (symbol)
GROUP BY symbol
UNION ALL
SELECT DISTINCT symbol, 'never_reported', 1
FROM stock_universe ANTI JOIN clean_feed USING (symbol)
WHERE delisted_on IS NULL
UNION ALL
SELECT symbol, 'wrong_sector', count(*)
FROM clean_feed ANTI JOIN stock_universe USING (symbol, sector)
WHERE sector IS NOT NULL AND symbol IN (SELECT symbol FROM stock_universe)
GROUP BY symbol
UNION ALL
SELECT symbol, 'several_sectors', count(DISTINCT sector)
FROM stock_universe
GROUP BY symbol
HAVING count(DISTINCT sector) > 1
