SELECT series_id, series_name, count(*) AS row_count, min(observation_date) AS min_observation,
       max(observation_date) AS max_observation
FROM silver_observations JOIN silver_series USING (series_id)
GROUP BY ALL
