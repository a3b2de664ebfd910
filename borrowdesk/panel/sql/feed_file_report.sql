-- Accepted and rejected lines per delivered file.
-- uses: judged_lines
SELECT file_name,
    count(line_no) AS data_lines,
    count(line_no) FILTER (reason IS NULL) AS accepted_lines,
    count(*) FILTER (reason = 'header') AS bad_header,
    count(*) FILTER (reason = 'shape') AS bad_shape,
    count(*) FILTER (reason = 'date') AS bad_date,
    count(*) FILTER (reason = 'number') AS bad_number,
    min(try_cast(cell['date'] AS DATE)) FILTER (reason IS NULL) AS first_date,
    max(try_cast(cell['date'] AS DATE)) FILTER (reason IS NULL) AS last_date
FROM (SELECT DISTINCT file_name FROM feed_lines)
LEFT JOIN judged_lines USING (file_name)
GROUP BY file_name
