-- Whether the axes are distinct and the scores sound.
-- uses: metric_series, sector_pressure
SELECT *, ((abs(observed) < 0.9) IS NOT TRUE)::BIGINT AS violations
FROM (
    SELECT unnest(['utilization_vs_fee', 'utilization_vs_days_to_cover', 'fee_vs_days_to_cover']) AS check_name,
        nullif(unnest([corr(utilization, fee), corr(utilization, days_to_cover), corr(fee, days_to_cover)]), 'nan')
            AS observed
    FROM metric_series
)
UNION ALL
SELECT 'score_range', max(sector_pressure_score),
    count(*) - count(*) FILTER (sector_pressure_score BETWEEN -1e-9 AND 100 + 1e-9)
FROM sector_pressure
UNION ALL
SELECT 'one_score_per_sector', (SELECT count(*) FROM sector_pressure),
    (SELECT count(DISTINCT sector) FROM stock_universe ANTI JOIN sector_pressure USING (sector))
    + (SELECT count(*) FROM sector_pressure ANTI JOIN stock_universe USING (sector))
