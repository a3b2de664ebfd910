-- Sector means by date.
-- uses: sector_scores
SELECT date, sector, name_count, avg_utilization, avg_fee_bps FROM sector_scores
