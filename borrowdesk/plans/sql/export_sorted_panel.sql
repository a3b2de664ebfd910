-- Each cleaned row's position by symbol and date.
-- uses: clean_feed
SELECT row_number() OVER (ORDER BY symbol, date) AS row_no, symbol, date, available_borrow_qty, borrow_fee_bps
FROM clean_feed
