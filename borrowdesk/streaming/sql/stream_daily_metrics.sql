-- Streaming ends where the batch does.
-- uses: daily_metrics
SELECT * FROM daily_metrics
