-- Least squares per sector on values from which each name's means have been taken.
-- uses: metric_series
WITH observations AS (
    SELECT sector, symbol, fee, utilization, lag(fee) OVER (PARTITION BY symbol ORDER BY date) AS previous
    FROM metric_series
    QUALIFY previous IS NOT NULL AND sector IS NOT NULL AND utilization BETWEEN 0 AND 100
),
centred AS (
    SELECT sector, symbol, fee - avg(fee) OVER name AS y,
        if(var_pop(previous) OVER name > 0, previous - avg(previous) OVER name, 0) AS p,
        if(var_pop(utilization) OVER name > 0, utilization - avg(utilization) OVER name, 0) AS u
    FROM observations
    WINDOW name AS (PARTITION BY sector, symbol)
),
sums AS (
    SELECT sector, count(*) AS observation_count, count(DISTINCT symbol) AS symbol_count,
        sum(p * p) AS pp, sum(u * u) AS uu, sum(p * u) AS pu, sum(p * y) AS py, sum(u * y) AS uy,
        if(pu * pu < (1 - 1e-12) * pp * uu, pp * uu - pu * pu, NULL) AS determinant
    FROM centred
    GROUP BY sector
)
SELECT sector, observation_count, symbol_count,
    (py * uu - uy * pu) / determinant AS fee_persistence,
    (uy * pp - py * pu) / determinant AS bps_per_utilization_point
FROM sums
WHERE observation_count - symbol_count >= 30
