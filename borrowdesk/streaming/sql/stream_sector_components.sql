-- Weekly sector means of the first rows.
-- uses: stream_first_rows
SELECT sector, date_trunc('week', date)::DATE AS week_start, count(*) AS row_count,
    avg(100 * borrowed_qty::DOUBLE / nullif(total_lendable_qty, 0)) AS avg_utilization,
    avg(borrow_fee_bps) AS avg_fee_bps
FROM stream_first_rows
WHERE sector IS NOT NULL
GROUP BY ALL
