-- The correlation of every two names of a market, by brute force.
-- uses: metric_series
WITH moves AS (
    SELECT market, symbol, date, move
    FROM metric_series JOIN (SELECT symbol, min(market) AS market FROM stock_universe GROUP BY symbol) USING (symbol)
    WHERE move IS NOT NULL
)
SELECT market, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::INT AS common_days,
    nullif(corr(a.move, b.move), 'nan') AS correlation
FROM moves AS a JOIN moves AS b USING (market, date)
WHERE a.symbol < b.symbol
GROUP BY market, a.symbol, b.symbol
HAVING common_days >= 60 AND round(correlation, 9) >= 0.5
