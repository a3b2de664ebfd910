-- uses: daily_metrics
WITH quoted AS (
    SELECT request.*, quote.date AS quote_date, available_borrow_qty, borrow_fee_bps, hard_to_borrow_flag,
        CASE WHEN available_borrow_qty IS NULL THEN 'no_quote'
             WHEN NOT EXISTS (
                 SELECT 1 FROM eligibility_lists list
                 WHERE list.symbol = request.symbol AND request_date BETWEEN valid_from AND valid_to
             ) THEN 'not_eligible'
             WHEN coalesce(requested_qty, 0) <= 0 THEN 'no_quantity' END AS refusal
    FROM locate_requests request
    ASOF LEFT JOIN daily_metrics quote ON quote.symbol = request.symbol AND request_date > quote.date
), drawn AS (
    SELECT *, CASE WHEN refusal IS NOT NULL THEN 0 ELSE greatest(0, least(
        requested_qty, available_borrow_qty + requested_qty::HUGEINT - sum(requested_qty) OVER queue
    )) END::BIGINT AS granted_qty
    FROM quoted
    WINDOW queue AS (
        PARTITION BY symbol, quote_date, refusal
        ORDER BY request_id NULLS FIRST, request_date, requested_qty ROWS UNBOUNDED PRECEDING
    )
)
SELECT request_id, symbol, request_date, requested_qty, quote_date, borrow_fee_bps, hard_to_borrow_flag,
    coalesce(refusal, CASE granted_qty WHEN requested_qty THEN 'full' WHEN 0 THEN 'exhausted' ELSE 'partial' END) AS status,
    granted_qty
FROM drawn
