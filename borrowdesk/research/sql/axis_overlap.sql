-- Rows and names per combination of axes.
-- uses: metric_series
SELECT supply_tight, expensive, crowded, count(symbol) AS row_count, count(DISTINCT symbol) AS symbol_count,
    count(*) FILTER (is_latest) AS latest_count,
    row_count / (SELECT nullif(count(*), 0) FROM metric_series) AS row_share
FROM (SELECT n & 4 > 0 AS supply_tight, n & 2 > 0 AS expensive, n & 1 > 0 AS crowded FROM range(8) AS numbers (n))
LEFT JOIN (
    SELECT *, (utilization_pct >= 85) IS TRUE AS supply_tight, (fee >= 300) IS TRUE AS expensive,
        (days_to_cover_proxy >= 2) IS TRUE AS crowded
    FROM metric_series
) USING (supply_tight, expensive, crowded)
GROUP BY supply_tight, expensive, crowded
