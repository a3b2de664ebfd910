-- The versions and fees of each repeated name and day.
-- uses: finite_feed
SELECT symbol, date, count(*) AS row_count,
    count(DISTINCT (
        sector, available_borrow_qty, total_lendable_qty, borrowed_qty, borrow_fee_bps, lending_rate_pct,
        collateral_requirement_pct, close_price, avg_daily_value
    )) AS version_count,
    min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
    first(borrow_fee_bps ORDER BY ingest_seq) AS first_fee_bps,
    last(borrow_fee_bps ORDER BY ingest_seq) AS last_fee_bps,
    min(borrow_fee_bps) AS min_fee_bps, max(borrow_fee_bps) AS max_fee_bps
FROM finite_feed
WHERE symbol IS NOT NULL AND date IS NOT NULL
GROUP BY symbol, date
HAVING count(*) > 1
