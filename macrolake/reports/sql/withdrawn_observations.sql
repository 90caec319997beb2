WITH reported AS (
    SELECT * FROM ${staged_rows}
    QUALIFY source_raw_id = max(source_raw_id) OVER (PARTITION BY series_id)
), histories AS (
    SELECT series_id, source_raw_id AS current_raw_id, max(observation_date) AS last_date
    FROM reported
    GROUP BY ALL
)
SELECT obs_id, series_id, observation_date, observation_value, current_raw_id
FROM silver_observations
JOIN histories USING (series_id)
ANTI JOIN reported USING (series_id, observation_date)
WHERE observation_date < last_date
