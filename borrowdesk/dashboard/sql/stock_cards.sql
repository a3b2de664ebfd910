-- Every name with its row of the latest date, if it has one.
-- uses: daily_metrics, latest_snapshot
SELECT symbol, last_date, date IS NOT NULL AS in_snapshot, utilization_pct, borrow_fee_bps, days_to_cover_proxy,
    collateral_requirement_pct, hard_to_borrow_flag, short_eligible, hard_to_borrow_reason
FROM (SELECT symbol, max(date) AS last_date FROM daily_metrics GROUP BY symbol)
LEFT JOIN latest_snapshot USING (symbol)
