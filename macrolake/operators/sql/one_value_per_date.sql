SELECT series_id, observation_date, observation_value
FROM ${valid_observations}
QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY obs_id DESC) = 1
