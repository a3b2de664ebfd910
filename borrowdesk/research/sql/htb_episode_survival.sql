-- The Kaplan-Meier table of episode lengths per sector.
-- uses: htb_episodes
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY sector ORDER BY episode_length) AS survival
FROM (
    SELECT sector, row_count AS episode_length,
        (SELECT count(*) FROM htb_episodes WHERE sector = own.sector AND row_count >= own.row_count) AS at_risk,
        count(*) FILTER (NOT unfinished) AS ended,
        count(*) FILTER (unfinished) AS censored
    FROM htb_episodes AS own
    WHERE sector IS NOT NULL
    GROUP BY sector, row_count
)
