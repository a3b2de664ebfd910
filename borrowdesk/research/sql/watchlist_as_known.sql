-- The whole pipeline once per evening, each evening's copy of a name kept apart by a date prefix.
-- uses: daily_metrics
WITH evenings AS (
    SELECT lending_feed.* REPLACE (evening || symbol AS symbol)
    FROM lending_feed
    JOIN (SELECT DISTINCT date AS evening FROM daily_metrics)
        ON date <= evening AND epoch_us(received_at) < epoch_us(evening + 1)
),
known AS (
    WITH lending_feed AS (FROM evenings)
    SELECT date, symbol[11:] AS symbol, hard_to_borrow_flag AS known_flag
    FROM $daily_metrics
    WHERE symbol[:10] = date::VARCHAR
)
SELECT date,
    count(known_flag) AS known_names,
    count(*) FILTER (known_flag) AS known_htb,
    count(hard_to_borrow_flag) AS final_names,
    count(*) FILTER (hard_to_borrow_flag) AS final_htb,
    count(*) FILTER (hard_to_borrow_flag AND known_flag IS NOT TRUE) AS missed,
    count(*) FILTER (known_flag AND hard_to_borrow_flag IS NOT TRUE) AS false_alarms
FROM known FULL JOIN daily_metrics USING (date, symbol)
GROUP BY date
