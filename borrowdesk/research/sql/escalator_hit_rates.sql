-- How often each warning is followed by a flag within five rows.
-- uses: metric_series
WITH cases AS (
    SELECT bool_or(hard_to_borrow_flag) OVER ahead AS hit,
        CASE
            WHEN daily_available_change_pct <= -15 AND daily_fee_change_bps >= 100 THEN 'both'
            WHEN daily_available_change_pct <= -15 THEN 'drop'
            WHEN daily_fee_change_bps >= 100 THEN 'spike'
            ELSE 'none'
        END AS escalator
    FROM metric_series
    WINDOW ahead AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
    QUALIFY NOT hard_to_borrow_flag AND count(*) OVER ahead = 5
)
SELECT escalator, count(hit) AS case_count, count(*) FILTER (hit) AS hit_count, avg(hit::INT) AS hit_rate,
    hit_rate / (SELECT nullif(avg(hit::INT), 0) FROM cases) AS lift
FROM unnest(['drop', 'spike', 'both', 'none']) AS escalators (escalator)
LEFT JOIN cases USING (escalator)
GROUP BY escalator
