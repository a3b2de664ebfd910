-- Rows with a filled fee, grouped by the day that it came from and the direction in which it was carried.
-- uses: cleaning_audit_trail, daily_metrics
SELECT symbol, fee_source_date AS source_date, min(date) AS start_date, max(date) AS end_date,
    count(*) AS row_count, any_value(borrow_fee_bps) AS borrow_fee_bps,
    max(abs(date - fee_source_date))::INT AS max_age_days,
    count(*) FILTER (hard_to_borrow_flag AND (utilization_pct >= 85 AND days_to_cover_proxy >= 2) IS NOT TRUE)
        AS dependent_flags
FROM cleaning_audit_trail
JOIN (SELECT ingest_seq, symbol, date FROM lending_feed) USING (ingest_seq)
JOIN daily_metrics USING (symbol, date)
WHERE date != fee_source_date
GROUP BY symbol, fee_source_date, date < fee_source_date
