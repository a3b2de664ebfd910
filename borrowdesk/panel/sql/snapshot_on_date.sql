-- The metrics of the last day of 2025.
-- uses: daily_metrics
SELECT * FROM daily_metrics WHERE date = DATE '2025-12-31'
