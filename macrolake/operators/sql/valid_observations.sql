-- The observations that have a date and a value and are not flagged as missing.
SELECT *
FROM silver_observations
WHERE observation_date IS NOT NULL AND observation_value IS NOT NULL AND NOT is_missing
