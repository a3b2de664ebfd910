-- The reported share of the expected grid per market and day, set against the holiday calendar.
-- uses: expected_grid
SELECT market, date, count(*) AS expected_names, count(*) FILTER (reported) AS reported_names,
    reported_names / expected_names AS coverage,
    if(shut, if(reported_names = 0, 'closed', 'open_on_holiday'), if(reported_names = 0, 'outage', 'trading')) AS status
FROM expected_grid
JOIN (SELECT symbol, min(market) AS market FROM stock_universe GROUP BY symbol) USING (symbol)
LEFT JOIN (SELECT DISTINCT market, date, true AS shut FROM market_holidays WHERE closure = 'full_day') USING (market, date)
GROUP BY market, date, shut
