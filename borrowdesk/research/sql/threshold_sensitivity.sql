-- Every metrics row under every rule set.
-- uses: daily_metrics
SELECT rule_set, date, count(*) FILTER (caught) AS caught_names,
    count(*) FILTER (caught AND NOT hard_to_borrow_flag) AS added_names,
    count(*) FILTER (hard_to_borrow_flag AND NOT caught) AS dropped_names
FROM (
    SELECT *,
        if(utilization_pct >= min_utilization_pct, 1, 0) + if(borrow_fee_bps >= min_fee_bps, 1, 0)
            + if(days_to_cover_proxy >= min_days_to_cover, 1, 0) >= axes_required AS caught
    FROM daily_metrics, rule_sets
)
GROUP BY rule_set, date
