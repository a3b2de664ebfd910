-- Each name's earliest metrics row.
-- uses: daily_metrics
SELECT symbol, date, sector, available_borrow_qty, borrow_fee_bps, utilization_pct, hard_to_borrow_flag,
    daily_available_change_pct, daily_fee_change_bps
FROM daily_metrics
QUALIFY date = min(date) OVER (PARTITION BY symbol)
