-- Control totals under the standard rule, under the supply-led one, and under that after the updates.
-- uses: daily_metrics, refresh_metrics_after_updates
WITH phases (phase, min_util, min_fee, min_cover, max_change, min_jump, util_weight, other_weight) AS (
    VALUES ('standard', 85, 300, 2, -15, 100, 1 / 3, 1 / 3),
        ('changed', 80, 400, 3, -10, 50, 0.6, 0.2),
        ('refreshed', 80, 400, 3, -10, 50, 0.6, 0.2)
),
judged AS (
    SELECT *, date = max(date) OVER (PARTITION BY phase) AS is_latest,
        list_filter([
            if(utilization_pct >= min_util, printf('supply tight (util %.0f%%)', utilization_pct), NULL),
            if(borrow_fee_bps >= min_fee, printf('expensive (%.0f bps)', borrow_fee_bps), NULL),
            if(days_to_cover_proxy >= min_cover, printf('crowded (DTC %.1f)', days_to_cover_proxy), NULL)
        ], lambda phrase: phrase IS NOT NULL) AS axes,
        list_filter([
            if(daily_available_change_pct <= max_change, 'availability dropping fast', NULL),
            if(daily_fee_change_bps >= min_jump, 'fee spiking', NULL)
        ], lambda phrase: phrase IS NOT NULL) AS warnings
    FROM (
        FROM daily_metrics, phases WHERE phase != 'refreshed'
        UNION ALL BY NAME
        FROM refresh_metrics_after_updates, phases WHERE phase = 'refreshed'
    )
),
components AS (
    SELECT phase, sector, unnest([1, 2, 3]) AS component, unnest([util_weight, other_weight, other_weight]) AS weight,
        unnest([
            avg(utilization_pct) FILTER (isfinite(utilization_pct)), avg(borrow_fee_bps), avg((len(axes) >= 2)::INT)
        ]) AS level
    FROM judged
    WHERE is_latest AND sector IS NOT NULL
    GROUP BY phase, sector, util_weight, other_weight
),
scores AS (
    SELECT phase, sector, 100 * sum(weight * coalesce(if(span >= 1e-12, (level - lowest) / span, 0), 0)) AS score
    FROM components JOIN (
        SELECT phase, component, min(level) AS lowest, max(level) - min(level) AS span FROM components GROUP BY ALL
    ) USING (phase, component)
    GROUP BY phase, sector
)
SELECT phase,
    count(*) FILTER (len(axes) >= 2) AS htb_rows,
    count(*) FILTER (len(axes) + len(warnings) = 0) AS normal_rows,
    count(*) FILTER (is_latest AND len(axes) >= 2) AS watchlist_rows,
    (SELECT sum(score) FROM scores WHERE scores.phase = phases.phase) AS score_sum,
    (sum(('availability dropping fast' IN warnings)::INT) FILTER (is_latest))::BIGINT AS declining_names,
    (sum((len(axes) >= 2)::INT) FILTER (is_latest))::BIGINT AS htb_names,
    (SELECT first(sector ORDER BY round(score, 6) DESC, sector) FROM scores WHERE scores.phase = phases.phase)
        AS top_sector,
    first(
        if(len(axes) >= 2, concat(symbol, ' (', sector, ') — ', array_to_string(axes || warnings, '; ')),
            'none flagged today')
        ORDER BY len(axes) < 2, utilization_pct DESC NULLS LAST, symbol
    ) FILTER (is_latest) AS top_name,
    avg(len(axes)) AS firing_sum
FROM phases LEFT JOIN judged USING (phase)
GROUP BY phases.phase
