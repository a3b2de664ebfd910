-- Components, scaled components, score and place of every sector on every date.
-- uses: metric_series
WITH components AS (
    SELECT date, is_latest, sector, count(*) AS name_count,
        avg(utilization) AS avg_utilization, avg(fee) AS avg_fee_bps, avg(hard_to_borrow_flag::INT) AS htb_ratio
    FROM metric_series
    WHERE sector IS NOT NULL
    GROUP BY ALL
),
ranges AS (
    SELECT date,
        min(avg_utilization) AS least_util, max(avg_utilization) - min(avg_utilization) AS util_range,
        min(avg_fee_bps) AS least_fee, max(avg_fee_bps) - min(avg_fee_bps) AS fee_range,
        min(htb_ratio) AS least_htb, max(htb_ratio) - min(htb_ratio) AS htb_range
    FROM components
    GROUP BY date
),
scored AS (
    SELECT components.*,
        coalesce(if(util_range >= 1e-12, (avg_utilization - least_util) / util_range, 0), 0) AS n_util,
        coalesce(if(fee_range >= 1e-12, (avg_fee_bps - least_fee) / fee_range, 0), 0) AS n_fee,
        coalesce(if(htb_range >= 1e-12, (htb_ratio - least_htb) / htb_range, 0), 0) AS n_htb,
        100 * (n_util + n_fee + n_htb) / 3 AS sector_pressure_score
    FROM components JOIN ranges USING (date)
)
SELECT *, row_number() OVER (PARTITION BY date ORDER BY round(sector_pressure_score, 6) DESC, sector)::INT AS place
FROM scored
