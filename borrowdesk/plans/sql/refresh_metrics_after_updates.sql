-- A full rebuild of the metrics from the merged panel.
-- uses: merge_feed_updates
WITH lending_feed AS (
    SELECT 0 AS ingest_seq, NULL AS received_at, * EXCLUDE (origin, update_id) FROM merge_feed_updates
)
SELECT * FROM $daily_metrics
