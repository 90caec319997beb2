SELECT series_id, native_frequency, observation_date AS latest_observation_date,
       observation_value AS latest_value, (DATE '2026-04-01' - observation_date)::INT AS age_days
FROM ${valid_observations}
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC, obs_id DESC) = 1
