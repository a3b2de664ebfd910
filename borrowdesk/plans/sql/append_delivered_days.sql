-- The new rows in a full rebuild from the feed followed by the deliveries.
-- uses: ingest_feed_files, daily_metrics
WITH combined AS (FROM lending_feed UNION ALL BY NAME FROM ingest_feed_files)
SELECT *
FROM (
    WITH lending_feed AS (
        SELECT * EXCLUDE (file_name, line_no)
            REPLACE (row_number() OVER (ORDER BY ingest_seq NULLS LAST, file_name, line_no) AS ingest_seq)
        FROM combined
    )
    SELECT * FROM $daily_metrics
)
ANTI JOIN daily_metrics USING (symbol, date)
