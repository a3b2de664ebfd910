-- Runs of flagged rows.
-- uses: metric_series
SELECT symbol, min(date) AS start_date, max(date) AS end_date, first(sector ORDER BY date) AS sector,
    count(*)::INT AS row_count, max(fee) AS peak_fee_bps, first(date ORDER BY fee DESC, date) AS peak_date,
    max(date) = any_value(last_date) AS unfinished
FROM (
    SELECT *, row_no - row_number() OVER (PARTITION BY symbol ORDER BY date) AS episode
    FROM metric_series
    WHERE hard_to_borrow_flag
)
JOIN (SELECT symbol, max(date) AS last_date FROM metric_series GROUP BY symbol) USING (symbol)
GROUP BY symbol, episode
