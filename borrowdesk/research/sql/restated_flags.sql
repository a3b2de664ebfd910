-- Past flags that differ between full rebuilds before and after the updates.
-- uses: daily_metrics, refresh_metrics_after_updates
SELECT symbol, date,
    CASE
        WHEN old.hard_to_borrow_flag IS NULL THEN 'added'
        WHEN new.hard_to_borrow_flag IS NULL THEN 'removed'
        WHEN new.hard_to_borrow_flag THEN 'raised'
        ELSE 'cleared'
    END AS restatement,
    old.hard_to_borrow_reason AS reason_before,
    new.hard_to_borrow_reason AS reason_after,
    updated IS NOT NULL AS directly_updated
FROM daily_metrics AS old
FULL JOIN refresh_metrics_after_updates AS new USING (symbol, date)
LEFT JOIN (SELECT DISTINCT symbol, date, true AS updated FROM feed_updates) USING (symbol, date)
WHERE (old.hard_to_borrow_flag IS TRUE) != (new.hard_to_borrow_flag IS TRUE)
    AND date <= (SELECT max(date) FROM daily_metrics)
