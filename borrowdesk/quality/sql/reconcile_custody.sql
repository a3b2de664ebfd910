-- Breaks between the cleaned feed and the custodian's newest entries.
-- uses: clean_feed
WITH custody AS (
    SELECT date, symbol, entry_id, total_lendable_qty AS custody_total, borrowed_qty AS custody_borrowed,
        if(isfinite(borrow_fee_bps), borrow_fee_bps, NULL) AS custody_fee_bps
    FROM custody_statements
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY symbol, date)
),
feed AS (
    SELECT date, symbol, total_lendable_qty AS feed_total, borrowed_qty AS feed_borrowed,
        borrow_fee_bps AS feed_fee_bps
    FROM clean_feed SEMI JOIN custody USING (date)
)
SELECT date, symbol,
    CASE WHEN entry_id IS NULL THEN 'feed_only' WHEN feed_fee_bps IS NULL THEN 'custody_only' ELSE 'differs' END
        AS status,
    if(status = 'differs', concat_ws(',',
        if(feed_total IS DISTINCT FROM custody_total, 'total_lendable_qty', NULL),
        if(feed_borrowed IS DISTINCT FROM custody_borrowed, 'borrowed_qty', NULL),
        if(abs(feed_fee_bps - custody_fee_bps) <= 1e-6, NULL, 'borrow_fee_bps')
    ), NULL) AS differing_columns,
    feed_total, custody_total, feed_borrowed, custody_borrowed, feed_fee_bps, custody_fee_bps
FROM feed FULL JOIN custody USING (date, symbol)
WHERE differing_columns IS DISTINCT FROM ''
