-- Every non-empty data line with its fields by header name and its reason for rejection, if any.
WITH split AS (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        if(
            regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
            [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
            ],
            NULL
        ) AS fields,
        ['available_borrow_qty', 'total_lendable_qty', 'borrowed_qty'] AS integers,
        ['borrow_fee_bps', 'lending_rate_pct', 'collateral_requirement_pct', 'close_price', 'avg_daily_value']
            AS decimals
    FROM feed_lines
),
cells AS (
    SELECT line.*, name, len(header.fields) AS field_count,
        len(list_filter(header.fields, lambda field: field = name)) AS times_named,
        nullif(line.fields[list_position(header.fields, name)], '') AS cell
    FROM split AS line
    JOIN split AS header ON header.file_name = line.file_name AND header.is_header,
        unnest(['date', 'symbol', 'sector', 'data_quality_note'] || line.integers || line.decimals) AS names (name)
    WHERE NOT line.is_header AND line.line_text != ''
)
SELECT file_name, line_no, line_text, map_from_entries(list((name, cell))) AS cell,
    CASE
        WHEN bool_or(times_named IS DISTINCT FROM 1) THEN 'header'
        WHEN bool_or(len(fields) IS DISTINCT FROM field_count) THEN 'shape'
        WHEN bool_or(name = 'date' AND cell IS NOT NULL AND (
            regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND year(try_cast(cell AS DATE)) > 0
        ) IS NOT TRUE) THEN 'date'
        WHEN bool_or(name IN integers AND cell IS NOT NULL AND (
            regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
        ) IS NOT TRUE) THEN 'number'
        WHEN bool_or(name IN decimals AND cell IS NOT NULL AND (
            regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE))
        ) IS NOT TRUE) THEN 'number'
    END AS reason
FROM cells
GROUP BY file_name, line_no, line_text
