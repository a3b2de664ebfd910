-- Each move in utilization joined to the fee changes up to five rows either side.
-- uses: metric_series
SELECT own.sector, (other.row_no - own.row_no)::INT AS lag_rows, count(*) AS pair_count,
    nullif(corr(own.move, other.daily_fee_change_bps), 'nan') AS correlation
FROM metric_series AS own
JOIN metric_series AS other ON other.symbol = own.symbol AND abs(other.row_no - own.row_no) <= 5
WHERE own.move IS NOT NULL AND own.sector IS NOT NULL AND other.daily_fee_change_bps IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 30
