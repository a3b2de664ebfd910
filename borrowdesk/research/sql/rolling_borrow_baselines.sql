-- Each row joined to its name's rows of the 28 days before.
-- uses: metric_series
SELECT own.symbol, own.date, own.borrow_fee_bps, count(past.fee)::INT AS baseline_rows,
    avg(past.fee) AS mean_fee_bps, max(past.fee) AS max_fee_bps, avg(past.utilization) AS mean_utilization,
    if(mean_fee_bps > 0, own.borrow_fee_bps / mean_fee_bps, NULL) AS fee_ratio,
    (own.borrow_fee_bps > max_fee_bps) IS TRUE AS new_fee_high
FROM metric_series AS own
LEFT JOIN metric_series AS past ON past.symbol = own.symbol AND past.date BETWEEN own.date - 28 AND own.date - 1
GROUP BY own.symbol, own.date, own.borrow_fee_bps
