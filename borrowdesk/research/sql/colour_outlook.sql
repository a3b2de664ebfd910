-- Colour transitions per sector, multiplied out step by step.
-- uses: metric_series
WITH RECURSIVE moves AS (
    SELECT sector,
        CASE WHEN hard_to_borrow_flag THEN 'Red' WHEN utilization >= 75 OR fee >= 200 THEN 'Amber' ELSE 'Green' END
            AS from_colour,
        lead(from_colour) OVER (PARTITION BY symbol ORDER BY date) AS to_colour
    FROM metric_series
    QUALIFY to_colour IS NOT NULL AND sector IS NOT NULL
),
step AS (
    SELECT sector, from_colour, to_colour, count(moves.sector) AS move_count,
        coalesce(
            move_count / nullif(sum(move_count) OVER (PARTITION BY sector, from_colour), 0),
            (from_colour = to_colour)::DOUBLE
        ) AS chance_1
    FROM (
        FROM (SELECT DISTINCT sector FROM moves),
            unnest(['Green', 'Amber', 'Red']) AS origins (from_colour),
            unnest(['Green', 'Amber', 'Red']) AS targets (to_colour)
    )
    LEFT JOIN moves USING (sector, from_colour, to_colour)
    GROUP BY sector, from_colour, to_colour
),
walk (sector, from_colour, to_colour, steps, chance) AS (
    SELECT sector, from_colour, to_colour, 1, chance_1 FROM step
    UNION ALL
    SELECT walk.sector, walk.from_colour, step.to_colour, steps + 1, sum(chance * chance_1)
    FROM walk JOIN step ON step.sector = walk.sector AND step.from_colour = walk.to_colour
    WHERE steps < 20
    GROUP BY ALL
)
SELECT step.*, max(chance) FILTER (steps = 5) AS chance_5, max(chance) FILTER (steps = 20) AS chance_20
FROM step JOIN walk USING (sector, from_colour, to_colour)
GROUP BY ALL
