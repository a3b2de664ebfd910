-- Every listed name on every weekday of the feed's period, and whether it reported.
-- uses: clean_feed
WITH weekdays AS (
    SELECT date, row_number() OVER (ORDER BY date) AS day_no
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM clean_feed)
    WHERE isodow(date) <= 5
)
SELECT symbol, date, day_no, borrow_fee_bps IS NOT NULL AS reported
FROM (
    SELECT DISTINCT symbol, date, day_no
    FROM stock_universe JOIN weekdays ON (date < listed_on OR date >= delisted_on) IS NOT TRUE
)
LEFT JOIN clean_feed USING (symbol, date)
