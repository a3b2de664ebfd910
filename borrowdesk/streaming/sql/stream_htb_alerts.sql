-- The earliest tripping quote of each eligible name and day.
-- uses: finite_feed
SELECT symbol, date, ingest_seq, received_at, borrow_fee_bps,
    if(nullif(100 * borrowed_qty::DOUBLE / total_lendable_qty, 'nan') >= 85, 1, 0)
        + if(borrow_fee_bps >= 300, 1, 0)
        + if(nullif(borrowed_qty * close_price / avg_daily_value, 'nan') >= 2, 1, 0) AS axes_held
FROM finite_feed AS feed
WHERE axes_held >= 2
    AND EXISTS (FROM eligibility_lists WHERE symbol = feed.symbol AND date BETWEEN valid_from AND valid_to)
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY symbol, date)
