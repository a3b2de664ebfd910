-- The tightest flagged name of each date and sector.
-- uses: daily_metrics
SELECT date, sector, symbol, utilization_pct, short_eligible, hard_to_borrow_reason,
    count(*) OVER (PARTITION BY date, sector) AS htb_names
FROM daily_metrics
WHERE hard_to_borrow_flag AND sector IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date, sector ORDER BY utilization_pct DESC NULLS LAST, symbol) = 1
