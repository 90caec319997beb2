SELECT * EXCLUDE (reason)
FROM ${metadata_outcomes}
WHERE reason IS NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY series_id)
