-- First rows with fees and rates filled within each name, and availability recomputed.
-- uses: stream_first_rows
SELECT *
FROM (
    SELECT * EXCLUDE (ingest_seq, received_at) REPLACE (
        if(borrowed_qty > total_lendable_qty, 0, total_lendable_qty - borrowed_qty) AS available_borrow_qty,
        coalesce(
            last_value(borrow_fee_bps IGNORE NULLS) OVER earlier,
            first_value(borrow_fee_bps IGNORE NULLS) OVER later
        ) AS borrow_fee_bps,
        coalesce(
            last_value(lending_rate_pct IGNORE NULLS) OVER earlier,
            first_value(lending_rate_pct IGNORE NULLS) OVER later
        ) AS lending_rate_pct,
        if(data_quality_note IN ('missing_fee', 'negative_qty'), 'repaired', data_quality_note)
            AS data_quality_note
    )
    FROM stream_first_rows
    WINDOW earlier AS (PARTITION BY symbol ORDER BY date),
           later AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
WHERE borrow_fee_bps IS NOT NULL AND lending_rate_pct IS NOT NULL
