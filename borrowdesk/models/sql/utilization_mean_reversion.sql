-- Each name's log-odds of utilization regressed on its previous value.
-- uses: metric_series
WITH levels AS (
    SELECT symbol, row_no, ln(utilization / (100 - utilization)) AS x
    FROM metric_series
    WHERE utilization > 0 AND utilization < 100
)
SELECT earlier.symbol, count(*)::INT AS pair_count,
    regr_intercept(later.x, earlier.x) AS intercept,
    regr_slope(later.x, earlier.x) AS persistence,
    if(persistence > 0 AND persistence < 1, ln(0.5) / ln(persistence), NULL) AS half_life_rows,
    if(persistence > 0 AND persistence < 1, 100 / (1 + exp(intercept / (persistence - 1))), NULL) AS baseline_pct
FROM levels AS earlier JOIN levels AS later ON later.symbol = earlier.symbol AND later.row_no = earlier.row_no + 1
GROUP BY earlier.symbol
HAVING count(*) >= 20 AND count(DISTINCT earlier.x) > 1
