-- The metrics of the greatest date.
-- uses: daily_metrics
SELECT * FROM daily_metrics WHERE date = (SELECT max(date) FROM daily_metrics)
