SELECT economy_id, measure, observation_date, max(observation_value) AS reading
FROM ${valid_observations} JOIN series_catalog USING (series_id)
GROUP BY ALL
