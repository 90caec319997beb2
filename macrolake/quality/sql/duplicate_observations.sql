SELECT series_id, observation_date, series_name, count(*) AS row_count,
       count(DISTINCT [observation_value]) AS distinct_values,
       min(obs_id) AS first_obs_id, max(obs_id) AS last_obs_id
FROM silver_observations JOIN silver_series USING (series_id)
WHERE observation_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
