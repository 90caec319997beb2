SELECT *, all_points = 1 AND valid_points = 1 AS grain_ok
FROM (SELECT series_id, strftime(last_day(observation_date), '%Y%m%d')::BIGINT AS month_key,
             count(*) AS all_points, count(observation_value) FILTER (NOT is_missing) AS valid_points
      FROM silver_observations
      WHERE native_frequency = 'M' AND observation_date IS NOT NULL
      GROUP BY ALL)
