-- Each name's newest first row beside its newest reported fee.
-- uses: stream_first_rows
SELECT symbol, date, sector, total_lendable_qty, borrowed_qty,
    if(borrowed_qty > total_lendable_qty, 0, total_lendable_qty - borrowed_qty) AS available_borrow_qty,
    last_fee_bps, fee_date, (date - fee_date)::INT AS fee_age_days
FROM stream_first_rows
LEFT JOIN (
    SELECT symbol, arg_max(borrow_fee_bps, date) AS last_fee_bps, max(date) AS fee_date
    FROM stream_first_rows
    WHERE borrow_fee_bps IS NOT NULL
    GROUP BY symbol
) USING (symbol)
QUALIFY date = max(date) OVER (PARTITION BY symbol)
