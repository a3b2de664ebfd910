-- Each spike joined to itself and the ten rows after it.
-- uses: metric_series
SELECT spike.sector, (follower.row_no - spike.row_no)::INT AS rows_after, count(*) AS spike_count,
    avg((follower.fee - base.fee) / spike.daily_fee_change_bps) AS mean_remaining,
    avg(follower.hard_to_borrow_flag::INT) AS htb_share
FROM metric_series AS spike
JOIN metric_series AS base ON base.symbol = spike.symbol AND base.row_no = spike.row_no - 1
JOIN metric_series AS follower ON follower.symbol = spike.symbol AND follower.row_no - spike.row_no BETWEEN 0 AND 10
WHERE spike.daily_fee_change_bps >= 100 AND spike.sector IS NOT NULL
GROUP BY ALL
