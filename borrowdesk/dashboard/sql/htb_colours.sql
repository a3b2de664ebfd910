-- Each name's colour per period.
-- uses: metric_series
SELECT symbol, period_name, avg(utilization) AS avg_utilization, avg(fee) AS avg_fee_bps,
    CASE
        WHEN bool_and(hard_to_borrow_flag) THEN 'Red'
        WHEN round(avg(utilization), 6) >= 75 OR round(avg(fee), 6) >= 200 THEN 'Amber'
        ELSE 'Green'
    END AS colour
FROM (
    SELECT *, unnest(['all', strftime(date, '%Y-%m'), if(is_latest, 'latest', NULL)]) AS period_name
    FROM metric_series
)
WHERE period_name IS NOT NULL
GROUP BY symbol, period_name
