-- The size of each list and how many of its symbols the feed matches.
-- uses: clean_feed
SELECT list_name, count(*) AS entry_count, count(DISTINCT symbol) AS symbol_count,
    count(DISTINCT symbol) FILTER (entries > 1) AS repeated_symbols,
    count(DISTINCT symbol) FILTER (is_matched) AS matched_symbols,
    entry_count = 100 AND symbol_count = 100 AS passed
FROM (
    SELECT *, count(*) OVER (PARTITION BY list_name, symbol) AS entries,
        EXISTS (FROM clean_feed WHERE symbol = list.symbol AND date BETWEEN valid_from AND valid_to) AS is_matched
    FROM eligibility_lists AS list
)
GROUP BY list_name
