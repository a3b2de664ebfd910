-- Row counts and scores of each desk's sectors.
-- uses: metric_series, sector_pressure
SELECT desk, sector, count(*) AS table_rows, count(*) FILTER (is_latest) AS snapshot_rows,
    count(*) FILTER (is_latest AND hard_to_borrow_flag) AS watchlist_rows, avg_utilization, sector_pressure_score
FROM (SELECT DISTINCT * FROM desk_sectors)
JOIN metric_series USING (sector)
LEFT JOIN sector_pressure USING (sector)
GROUP BY ALL
