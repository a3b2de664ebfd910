-- The size of each stage of the batch.
-- uses: daily_metrics, sector_pressure, htb_watchlist
SELECT 'raw' AS stage, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count, max(date) AS latest_date
FROM lending_feed
UNION ALL
SELECT unnest(['cleaned', 'metrics', 'table']), count(*), count(DISTINCT symbol), max(date) FROM daily_metrics
UNION ALL
SELECT 'sector_pressure', count(*), NULL, max(date) FROM sector_pressure
UNION ALL
SELECT 'watchlist', count(*), count(DISTINCT symbol), max(date) FROM htb_watchlist
