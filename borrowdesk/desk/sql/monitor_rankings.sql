-- The latest date's first ten names in four rankings.
-- uses: latest_snapshot
SELECT ranking,
    row_number() OVER (PARTITION BY ranking ORDER BY direction * ranked_value NULLS LAST, symbol)::INT AS place,
    symbol, sector, ranked_value, hard_to_borrow_flag
FROM latest_snapshot, LATERAL (
    VALUES ('utilization', utilization_pct, -1), ('fee_increase', daily_fee_change_bps, -1),
        ('availability_decline', daily_available_change_pct, 1), ('days_to_cover', days_to_cover_proxy, -1)
) AS rankings (ranking, ranked_value, direction)
QUALIFY place <= 10
