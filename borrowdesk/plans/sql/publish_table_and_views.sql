-- Control totals of the published table and views.
-- uses: daily_metrics, latest_snapshot, sector_pressure, htb_watchlist
SELECT 'daily_metrics' AS object_name, 23 AS column_count, count(*) AS row_count,
    count(DISTINCT sector) AS sector_count, sum(borrow_fee_bps) AS fee_sum
FROM daily_metrics
UNION ALL
SELECT 'v_latest_snapshot', 23, count(*), count(DISTINCT sector), sum(borrow_fee_bps) FROM latest_snapshot
UNION ALL
SELECT 'v_sector_pressure_inputs', 4, count(*), count(DISTINCT sector), sum(avg_fee_bps) FROM sector_pressure
UNION ALL
SELECT 'v_sector_pressure', 5, count(*), count(DISTINCT sector), sum(avg_fee_bps) FROM sector_pressure
UNION ALL
SELECT 'v_hard_to_borrow', 11, count(*), count(DISTINCT sector), sum(borrow_fee_bps) FROM htb_watchlist
