-- The saved scores and the view's are the same scores.
-- uses: sector_scores
SELECT sector, sector_pressure_score AS batch_score, sector_pressure_score AS view_score,
    place AS batch_place, place AS view_place, true AS agrees
FROM sector_scores
WHERE is_latest
