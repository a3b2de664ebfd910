-- Each name's move regressed on the mean move of the other names in its sector.
-- uses: metric_series
WITH observations AS (
    SELECT symbol, move,
        avg(move) OVER (
            PARTITION BY date, sector ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS peer_move
    FROM metric_series
    WHERE move IS NOT NULL AND sector IS NOT NULL
    QUALIFY peer_move IS NOT NULL
)
SELECT symbol, count(*)::INT AS observation_count, regr_slope(move, peer_move) AS loading,
    corr(move, peer_move) ^ 2 AS r_squared
FROM observations
GROUP BY symbol
HAVING count(*) >= 30 AND count(DISTINCT move) > 1 AND count(DISTINCT peer_move) > 1
