WITH failures AS (
    SELECT 'duplicate_keys' AS check_name, series_id FROM silver_observations
    QUALIFY count(observation_date) OVER (PARTITION BY series_id, observation_date) > 1
    UNION ALL
    SELECT 'null_dates', series_id FROM silver_observations WHERE observation_date IS NULL
    UNION ALL
    SELECT 'unflagged_nulls', series_id FROM silver_observations
    WHERE observation_value IS NULL AND NOT is_missing
    UNION ALL
    SELECT 'unknown_series', series_id FROM silver_observations ANTI JOIN silver_series USING (series_id)
), checks AS (
    SELECT unnest(['duplicate_keys', 'null_dates', 'unflagged_nulls', 'unknown_series']) AS check_name
)
SELECT check_name, (SELECT count(*) FROM silver_observations) AS rows_checked,
       count(series_id) AS failing_rows, count(DISTINCT series_id) AS failing_series,
       count(series_id) = 0 AS passed
FROM checks LEFT JOIN failures USING (check_name)
GROUP BY check_name
