-- Fee statistics per sector and five-point band of utilization.
-- uses: metric_series
SELECT sector, least(utilization - utilization % 5, 95)::INT AS band_start, count(*) AS row_count,
    avg(fee) AS mean_fee_bps, quantile_cont(fee, 0.5) AS median_fee_bps, quantile_cont(fee, 0.9) AS p90_fee_bps,
    avg((fee >= 300)::INT) AS expensive_share
FROM metric_series
WHERE sector IS NOT NULL AND utilization BETWEEN 0 AND 100
GROUP BY ALL
