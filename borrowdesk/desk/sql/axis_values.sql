-- The metrics with one row per axis.
-- uses: metric_series
SELECT metric_series.*, axis, threshold, level, if(isfinite(level), level, NULL) AS finite_level
FROM metric_series, LATERAL (
    VALUES ('utilization', 85::DOUBLE, utilization_pct), ('fee', 300, borrow_fee_bps),
        ('days_to_cover', 2, days_to_cover_proxy)
) AS axes (axis, threshold, level)
