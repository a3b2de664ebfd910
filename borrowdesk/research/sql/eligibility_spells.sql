-- Runs of eligible days, found by listing every day.
-- uses: daily_metrics
WITH days AS (
    SELECT *, date - (dense_rank() OVER (PARTITION BY symbol ORDER BY date))::INT AS spell
    FROM (
        SELECT symbol, list_name, unnest(generate_series(valid_from, valid_to, INTERVAL 1 DAY))::DATE AS date
        FROM eligibility_lists
    )
)
SELECT symbol, min(date) AS eligible_from, max(date) AS eligible_to, count(DISTINCT list_name) AS list_count,
    count(DISTINCT date) FILTER (hard_to_borrow_flag IS NOT NULL) AS feed_days,
    count(DISTINCT date) FILTER (hard_to_borrow_flag) AS htb_days
FROM days LEFT JOIN daily_metrics USING (symbol, date)
GROUP BY symbol, spell
