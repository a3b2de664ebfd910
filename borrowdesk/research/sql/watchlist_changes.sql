-- Each trading date's flags against those of the one before.
-- uses: daily_metrics
WITH steps AS (
    SELECT date AS day, lag(date) OVER (ORDER BY date) AS previous_date
    FROM (SELECT DISTINCT date FROM daily_metrics)
    QUALIFY previous_date IS NOT NULL
)
SELECT day AS date, symbol, previous_date,
    CASE new.hard_to_borrow_flag WHEN true THEN 'joined' WHEN false THEN 'cleared' ELSE 'unreported' END AS movement,
    if(movement = 'joined', new.sector, old.sector) AS sector,
    if(movement = 'joined', new.hard_to_borrow_reason, old.hard_to_borrow_reason) AS hard_to_borrow_reason
FROM (FROM steps JOIN daily_metrics ON date = day) AS new
FULL JOIN (FROM steps JOIN daily_metrics ON date = previous_date) AS old USING (day, previous_date, symbol)
WHERE (new.hard_to_borrow_flag IS TRUE) != (old.hard_to_borrow_flag IS TRUE)
