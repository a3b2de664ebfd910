-- The cumulative distribution of each axis within each date.
-- uses: axis_values
SELECT date, symbol,
    max(percentile) FILTER (axis = 'utilization') AS utilization_percentile,
    max(percentile) FILTER (axis = 'fee') AS fee_percentile,
    max(percentile) FILTER (axis = 'days_to_cover') AS days_to_cover_percentile
FROM (
    SELECT *, 100 * cume_dist() OVER (PARTITION BY date, axis ORDER BY level) AS percentile
    FROM axis_values
    WHERE level IS NOT NULL
)
GROUP BY date, symbol
