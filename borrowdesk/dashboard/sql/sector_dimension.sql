-- One row per spelling of a sector.
-- uses: clean_feed
SELECT sector, count(DISTINCT symbol) AS symbol_count, min(date) AS first_date, max(date) AS last_date
FROM clean_feed
WHERE sector IS NOT NULL
GROUP BY sector
