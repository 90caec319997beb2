SELECT series_id, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count,
       count(*) FILTER (observation_value IS NULL AND NOT is_missing) AS unflagged_nulls,
       count(*) FILTER (is_missing) / count(*) AS missing_rate
FROM silver_observations
GROUP BY series_id
