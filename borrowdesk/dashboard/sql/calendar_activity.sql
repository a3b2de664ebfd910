-- Every calendar day with its rows and the month's flagged names so far.
-- uses: daily_metrics
SELECT day AS date, isodow(day) <= 5 AS is_weekday,
    (SELECT count(*) FROM daily_metrics WHERE date = day) AS name_count,
    (SELECT sum(available_borrow_value) FROM daily_metrics WHERE date = day) AS available_borrow_value,
    (
        SELECT count(DISTINCT symbol) FROM daily_metrics
        WHERE hard_to_borrow_flag AND date BETWEEN date_trunc('month', day) AND day
    ) AS htb_names_month_to_date
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM daily_metrics)
