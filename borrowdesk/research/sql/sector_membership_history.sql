-- The rows at which a name's sector changes, each valid until the next.
-- uses: clean_feed
WITH starts AS (
    SELECT symbol, sector, date, row_number() OVER history AS row_no, count(*) OVER (PARTITION BY symbol) AS all_rows
    FROM clean_feed
    WHERE sector IS NOT NULL
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
    QUALIFY sector IS DISTINCT FROM lag(sector) OVER history
)
SELECT symbol, (row_number() OVER versions)::INT AS version_no, sector, date AS valid_from,
    lead(date) OVER versions - 1 AS valid_to,
    coalesce(lead(row_no) OVER versions, all_rows + 1) - row_no AS row_count
FROM starts
WINDOW versions AS (PARTITION BY symbol ORDER BY date)
