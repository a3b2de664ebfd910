-- Sessions of each name's rows, split by pauses of more than ten minutes.
WITH pauses AS (
    SELECT *, epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY symbol ORDER BY received_at)
        AS pause
    FROM lending_feed
    WHERE symbol IS NOT NULL
)
SELECT symbol, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS row_count,
    count(*) FILTER (data_quality_note = 'duplicate') AS noted_duplicates
FROM (SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY symbol ORDER BY received_at) AS burst FROM pauses)
GROUP BY symbol, burst
HAVING count(*) >= 3
