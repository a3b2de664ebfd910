-- The first rows after the newest update of each name and day.
-- uses: stream_first_rows
WITH newest AS (
    SELECT * REPLACE (
        if(isfinite(borrow_fee_bps), borrow_fee_bps, NULL) AS borrow_fee_bps,
        if(isfinite(lending_rate_pct), lending_rate_pct, NULL) AS lending_rate_pct,
        if(isfinite(collateral_requirement_pct), collateral_requirement_pct, NULL) AS collateral_requirement_pct,
        if(isfinite(close_price), close_price, NULL) AS close_price,
        if(isfinite(avg_daily_value), avg_daily_value, NULL) AS avg_daily_value
    )
    FROM feed_updates
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY update_id DESC) = 1
)
SELECT * EXCLUDE (ingest_seq, received_at), 'feed' AS origin
FROM stream_first_rows ANTI JOIN newest USING (symbol, date)
UNION ALL BY NAME
SELECT newest.* EXCLUDE (received_at, withdrawn), if(ingest_seq IS NULL, 'added', 'replaced') AS origin
FROM newest LEFT JOIN stream_first_rows USING (symbol, date)
WHERE NOT withdrawn
