-- What cleaning did to each raw row.
-- uses: stream_first_rows, clean_feed
WITH kept AS (
    SELECT ingest_seq,
        (
            SELECT coalesce(max(date) FILTER (date <= own.date), min(date)) FROM stream_first_rows
            WHERE symbol = own.symbol AND borrow_fee_bps IS NOT NULL
        ) AS fee_source_date,
        (
            SELECT coalesce(max(date) FILTER (date <= own.date), min(date)) FROM stream_first_rows
            WHERE symbol = own.symbol AND lending_rate_pct IS NOT NULL
        ) AS rate_source_date,
        own.available_borrow_qty IS DISTINCT FROM clean_feed.available_borrow_qty AS available_changed
    FROM stream_first_rows AS own JOIN clean_feed USING (symbol, date)
)
SELECT ingest_seq,
    CASE
        WHEN symbol IS NULL OR date IS NULL THEN 'no_key'
        WHEN ingest_seq != least_seq THEN 'duplicate'
        WHEN available_changed IS NULL THEN 'unfillable'
        ELSE 'kept'
    END AS outcome,
    if(outcome = 'duplicate', least_seq, NULL) AS duplicate_of,
    fee_source_date, rate_source_date, available_changed
FROM (SELECT *, min(ingest_seq) OVER (PARTITION BY symbol, date) AS least_seq FROM lending_feed)
LEFT JOIN kept USING (ingest_seq)
