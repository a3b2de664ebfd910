-- The three highest-scoring sectors of each date.
-- uses: sector_scores
SELECT date, place, sector, sector_pressure_score, avg_utilization, avg_fee_bps, htb_ratio
FROM sector_scores
WHERE place <= 3
