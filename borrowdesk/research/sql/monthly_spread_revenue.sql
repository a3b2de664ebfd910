-- Accruals per sector and month.
-- uses: daily_metrics
SELECT sector, strftime(date, '%Y-%m') AS year_month, sum(held)::BIGINT AS accrual_days,
    sum(borrowed_value * borrow_fee_bps / 10000 * held / 365) AS borrower_fees,
    sum(borrowed_value * lending_rate_bps / 10000 * held / 365) AS lender_income,
    sum(borrowed_value * intermediary_spread_bps / 10000 * held / 365) AS intermediary_income
FROM (SELECT *, coalesce(lead(date) OVER (PARTITION BY symbol ORDER BY date) - date, 1) AS held FROM daily_metrics)
WHERE sector IS NOT NULL AND borrowed_value IS NOT NULL
GROUP BY ALL
