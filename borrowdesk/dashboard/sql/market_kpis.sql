-- The headline measures at four grains.
-- uses: metric_series
SELECT ['month_sector', 'month', 'sector', 'total'][grouping(month, own_sector) + 1] AS grain,
    coalesce(month, 'ALL') AS year_month,
    coalesce(own_sector, 'ALL') AS sector,
    sum(available_borrow_value) FILTER (isfinite(available_borrow_value)) AS total_available_borrow_value,
    avg(fee) AS avg_fee_bps,
    avg(utilization) AS avg_utilization,
    count(DISTINCT symbol) FILTER (hard_to_borrow_flag) AS htb_names,
    count(DISTINCT symbol) FILTER (daily_available_change_pct <= -15) AS declining_names
FROM (SELECT * RENAME (sector AS own_sector), strftime(date, '%Y-%m') AS month FROM metric_series)
GROUP BY CUBE (month, own_sector)
HAVING count(*) > 0 AND (own_sector IS NOT NULL OR grouping(own_sector) = 1)
