-- Rows per note before and after cleaning.
-- uses: clean_feed
SELECT stage, data_quality_note, count(*) AS row_count,
    row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, data_quality_note) AS place
FROM (
    SELECT 'raw' AS stage, data_quality_note FROM lending_feed
    UNION ALL
    SELECT 'cleaned', data_quality_note FROM clean_feed
)
WHERE data_quality_note IS NOT NULL
GROUP BY stage, data_quality_note
