-- The memo's facts for every date.
-- uses: daily_metrics, sector_scores
SELECT date,
    count(*) FILTER (daily_available_change_pct <= -15) AS declining_names,
    count(*) FILTER (hard_to_borrow_flag) AS htb_names,
    any_value(top_sector) AS top_sector,
    coalesce(
        first(concat(symbol, ' (', sector, ') — ', hard_to_borrow_reason)
            ORDER BY utilization_pct DESC NULLS LAST, symbol) FILTER (hard_to_borrow_flag),
        'none flagged today'
    ) AS top_name,
    first(symbol ORDER BY daily_fee_change_bps DESC NULLS LAST, symbol) AS fee_mover,
    max(daily_fee_change_bps) AS fee_change_bps,
    first(symbol ORDER BY daily_available_change_pct NULLS LAST, symbol) AS availability_mover,
    min(daily_available_change_pct) AS availability_change_pct
FROM daily_metrics
LEFT JOIN (SELECT date, sector AS top_sector FROM sector_scores WHERE place = 1) USING (date)
GROUP BY date
