-- Volume and faults per UTC hour of arrival.
-- uses: finite_feed
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS row_count,
    count(*) FILTER (symbol IS NULL OR date IS NULL) AS no_key_rows,
    count(*) FILTER (borrow_fee_bps IS NULL) AS missing_fee_rows,
    count(*) FILTER (available_borrow_qty < 0) AS negative_qty_rows,
    count(*) FILTER (delay > 0) AS late_rows,
    max(delay)::INT AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - date AS delay FROM finite_feed)
GROUP BY hour_start
