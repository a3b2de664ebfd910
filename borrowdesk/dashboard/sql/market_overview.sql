-- The latest date's names beside their sector's score.
-- uses: latest_snapshot, sector_pressure
SELECT symbol, sector, utilization_pct, borrow_fee_bps, days_to_cover_proxy, hard_to_borrow_flag, short_eligible,
    sector_pressure_score
FROM latest_snapshot LEFT JOIN sector_pressure USING (sector)
