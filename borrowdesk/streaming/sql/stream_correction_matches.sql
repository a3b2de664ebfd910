-- Each update beside the first feed row of its name and day.
-- uses: stream_first_rows
SELECT DISTINCT update_id, symbol, date, withdrawn,
    if(isfinite(new.borrow_fee_bps), new.borrow_fee_bps, NULL) AS new_fee_bps,
    ingest_seq, old.borrow_fee_bps AS old_fee_bps,
    (epoch_us(new.received_at) - epoch_us(old.received_at)) / 1e6 AS delay_seconds
FROM feed_updates AS new LEFT JOIN stream_first_rows AS old USING (symbol, date)
