-- The rows and the control total of each dataset on each desk's dashboard.
-- uses: metric_series, sector_pressure
WITH chosen AS (SELECT DISTINCT desk, sector FROM desk_sectors),
seen AS (SELECT *, strftime(date, '%Y-%m') AS month FROM chosen JOIN metric_series USING (sector)),
today AS (FROM seen WHERE is_latest),
saved (desk, dataset, value) AS (
    SELECT desk, 'market_kpis', (count(DISTINCT symbol) FILTER (hard_to_borrow_flag))::DOUBLE
    FROM seen GROUP BY desk, CUBE (month, sector)
    UNION ALL
    SELECT desk, 'market_overview', sector_pressure_score FROM today JOIN sector_pressure USING (sector)
    UNION ALL
    SELECT desk, 'sector_pressure', sector_pressure_score FROM chosen JOIN sector_pressure USING (sector)
    UNION ALL
    SELECT desk, 'htb_trend', count(*) FILTER (hard_to_borrow_flag AND short_eligible) FROM seen GROUP BY desk, date
    UNION ALL
    SELECT desk, 'stock_cards', max(utilization_pct) FILTER (is_latest) FROM seen GROUP BY desk, symbol
    UNION ALL
    SELECT desk, 'stock_histories', borrow_fee_bps FROM seen
    UNION ALL
    SELECT desk, 'htb_watchlist', borrow_fee_bps FROM today WHERE hard_to_borrow_flag
    UNION ALL
    SELECT desk, 'htb_colours', avg(fee) FROM seen GROUP BY desk, symbol, ROLLUP (month)
    UNION ALL
    SELECT desk, 'htb_colours', fee FROM today
    UNION ALL
    SELECT desk, 'monitor_rankings', ranked_value
    FROM today, LATERAL (
        VALUES (1, utilization_pct, -1), (2, daily_fee_change_bps, -1), (3, daily_available_change_pct, 1),
            (4, days_to_cover_proxy, -1)
    ) AS rankings (ranking, ranked_value, direction)
    QUALIFY row_number() OVER (PARTITION BY desk, ranking ORDER BY direction * ranked_value NULLS LAST, symbol) <= 10
),
expected AS (
    SELECT DISTINCT desk, unnest([
        'market_kpis', 'market_overview', 'sector_pressure', 'htb_trend', 'stock_cards', 'stock_histories',
        'htb_watchlist', 'htb_colours', 'monitor_rankings'
    ]) AS dataset
    FROM desk_sectors
)
SELECT desk, dataset, count(saved.dataset) AS row_count, sum(value) FILTER (isfinite(value)) AS control_total
FROM expected LEFT JOIN saved USING (desk, dataset)
GROUP BY desk, dataset
