SELECT obs_id, problem, series_id, observation_date, observation_value, run_id, source_raw_id
FROM (SELECT *, unnest([if(observation_date IS NULL, 'null_date', NULL),
                        if(observation_value IS NULL AND NOT is_missing, 'unflagged_null', NULL),
                        if(observation_value IS NOT NULL AND is_missing, 'flagged_value', NULL)])
                    AS problem
      FROM silver_observations)
WHERE problem IS NOT NULL
