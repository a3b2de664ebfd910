-- The raw feed with NaN and infinite numbers as null.
SELECT * REPLACE (
    if(isfinite(borrow_fee_bps), borrow_fee_bps, NULL) AS borrow_fee_bps,
    if(isfinite(lending_rate_pct), lending_rate_pct, NULL) AS lending_rate_pct,
    if(isfinite(collateral_requirement_pct), collateral_requirement_pct, NULL) AS collateral_requirement_pct,
    if(isfinite(close_price), close_price, NULL) AS close_price,
    if(isfinite(avg_daily_value), avg_daily_value, NULL) AS avg_daily_value
)
FROM lending_feed
