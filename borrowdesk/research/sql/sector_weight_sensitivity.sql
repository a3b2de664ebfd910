-- The latest sector scores under every usable weighting.
-- uses: sector_scores
SELECT rule_set, sector,
    100 * (weight_utilization * n_util + weight_fee * n_fee + weight_htb * n_htb) AS weighted_score,
    row_number() OVER (PARTITION BY rule_set ORDER BY round(weighted_score, 6) DESC, sector)::INT AS place,
    sector_scores.place AS standard_place
FROM sector_scores, rule_sets
WHERE is_latest AND least(weight_utilization, weight_fee, weight_htb) >= 0
    AND abs(weight_utilization + weight_fee + weight_htb - 1) <= 1e-9
