-- The metrics rows on which each rule is not true.
-- uses: metric_series
UNPIVOT (
    SELECT
        count(*) - count(*) FILTER (available_borrow_qty + borrowed_qty = total_lendable_qty) AS pool_identity,
        count(*) - count(*) FILTER (utilization_pct BETWEEN 0 AND 100) AS utilization_range,
        count(*) - count(*) FILTER (available_borrow_qty >= 0) AS available_non_negative,
        count(*) - count(*) FILTER (borrowed_qty >= 0) AS borrowed_non_negative,
        count(*) - count(*) FILTER (days_to_cover_proxy >= 0) AS days_to_cover_non_negative,
        count(*) - count(*) FILTER (intermediary_spread_bps >= -1e-6) AS spread_non_negative,
        count(*) FILTER (hard_to_borrow_flag != ((
            utilization_pct >= 85 AND (fee >= 300 OR days_to_cover_proxy >= 2)
            OR fee >= 300 AND days_to_cover_proxy >= 2
        ) IS TRUE)) AS flag_two_of_three,
        count(daily_available_change_pct) FILTER (row_no = 1) AS first_change_null
    FROM metric_series
) ON COLUMNS(*) INTO NAME check_name VALUE violations
