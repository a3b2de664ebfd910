-- The unscaled components of the latest date.
-- uses: sector_pressure
SELECT sector, avg_utilization, avg_fee_bps, htb_ratio FROM sector_pressure
