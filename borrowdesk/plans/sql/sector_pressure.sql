-- The sector table of the latest date.
-- uses: sector_scores
SELECT sector, avg_utilization, avg_fee_bps, htb_ratio, n_util, n_fee, n_htb, sector_pressure_score, date
FROM sector_scores
WHERE is_latest
