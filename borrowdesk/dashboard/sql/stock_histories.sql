-- The histories of the names on the watchlist.
-- uses: daily_metrics, htb_watchlist
SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date)::INT AS point_no,
    available_borrow_qty, borrow_fee_bps, utilization_pct, days_to_cover_proxy
FROM daily_metrics SEMI JOIN htb_watchlist USING (symbol)
