-- Stopping and resuming changes nothing.
-- uses: daily_metrics
SELECT * FROM daily_metrics
