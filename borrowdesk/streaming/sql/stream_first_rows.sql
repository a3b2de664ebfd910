-- The first row of each name and day, as reported.
-- uses: finite_feed
SELECT *
FROM finite_feed
WHERE symbol IS NOT NULL AND date IS NOT NULL
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY symbol, date)
