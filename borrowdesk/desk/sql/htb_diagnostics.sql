-- Correlations and firing rates of the axes.
-- uses: axis_values
SELECT axis, threshold,
    nullif(corr(finite_level, utilization), 'nan') AS corr_utilization,
    nullif(corr(finite_level, fee), 'nan') AS corr_fee,
    nullif(corr(finite_level, days_to_cover), 'nan') AS corr_days_to_cover,
    count(*) FILTER (level >= threshold) / count(*) AS firing_panel,
    count(*) FILTER (is_latest AND level >= threshold) / count(*) FILTER (is_latest) AS firing_latest,
    max(date) AS latest_date
FROM axis_values
GROUP BY axis, threshold
