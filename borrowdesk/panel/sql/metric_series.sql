-- The metrics with each row's position in its name's history, finite axis values and move in utilization.
-- uses: daily_metrics
SELECT *, row_number() OVER history AS row_no, utilization - lag(utilization) OVER history AS move
FROM (
    SELECT *,
        if(isfinite(utilization_pct), utilization_pct, NULL) AS utilization,
        borrow_fee_bps AS fee,
        if(isfinite(days_to_cover_proxy), days_to_cover_proxy, NULL) AS days_to_cover,
        date = max(date) OVER () AS is_latest
    FROM daily_metrics
)
WINDOW history AS (PARTITION BY symbol ORDER BY date)
