-- The loan book per date and sector.
-- uses: daily_metrics
SELECT date, sector, sum(borrowed_value) AS loan_value,
    coalesce(sum(borrowed_value) FILTER (hard_to_borrow_flag), 0) AS htb_value,
    sum(borrowed_value * collateral_requirement_pct / 100) AS collateral_due,
    sum(book_share * borrow_fee_bps) AS weighted_fee_bps,
    sum(book_share * book_share) AS concentration,
    first(symbol ORDER BY borrowed_value DESC, symbol) AS largest_symbol
FROM (
    SELECT *, borrowed_value / sum(borrowed_value) OVER (PARTITION BY date, sector) AS book_share
    FROM daily_metrics
    WHERE sector IS NOT NULL AND isfinite(borrowed_value) AND borrowed_value > 0
)
GROUP BY date, sector
