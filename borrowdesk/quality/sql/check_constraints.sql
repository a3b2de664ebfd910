-- Constraint breaches before and after cleaning.
-- uses: clean_feed
WITH staged AS (
    SELECT 'raw' AS stage, true AS present, date, symbol, sector FROM lending_feed
    UNION ALL
    SELECT 'cleaned', true, date, symbol, sector FROM clean_feed
),
counts AS (
    SELECT stage,
        count(present) FILTER (date IS NULL) AS date_null,
        count(present) FILTER (symbol IS NULL) AS symbol_null,
        count(present) FILTER (sector IS NULL) AS sector_null,
        count(*) FILTER (length(symbol) > 16) AS symbol_too_long,
        count(*) FILTER (length(sector) > 64) AS sector_too_long,
        count(*) FILTER (copy_no = 2 AND date IS NOT NULL AND symbol IS NOT NULL) AS key_repeated
    FROM (VALUES ('raw'), ('cleaned')) AS stages (stage)
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY stage, date, symbol) AS copy_no FROM staged) USING (stage)
    GROUP BY stage
)
UNPIVOT counts ON COLUMNS(* EXCLUDE stage) INTO NAME check_name VALUE violations
