-- The latest date's flagged names, tightest first.
-- uses: latest_snapshot
SELECT date, symbol, sector, available_borrow_qty, borrow_fee_bps, utilization_pct, days_to_cover_proxy,
    daily_available_change_pct, daily_fee_change_bps, short_eligible, hard_to_borrow_reason,
    row_number() OVER (ORDER BY utilization_pct DESC NULLS LAST, symbol) AS place,
    if(short_eligible, 'actionable', 'informational') AS actionability
FROM latest_snapshot
WHERE hard_to_borrow_flag
