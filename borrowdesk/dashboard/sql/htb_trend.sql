-- Flagged names by date.
-- uses: daily_metrics
SELECT date, count(*) AS name_count, count(*) FILTER (hard_to_borrow_flag) AS htb_names,
    count(*) FILTER (hard_to_borrow_flag AND short_eligible) AS actionable_names
FROM daily_metrics
GROUP BY date
