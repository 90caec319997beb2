WITH sightings AS (
    SELECT * FROM ${staged_rows}
    QUALIFY element_pos = max(element_pos) OVER (PARTITION BY source_raw_id, observation_date)
), grouped AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, observation_date ORDER BY source_raw_id)
              - row_number() OVER (PARTITION BY series_id, observation_date, observation_value, is_missing
                                   ORDER BY source_raw_id) AS stretch
    FROM sightings
), versions AS (
    SELECT series_id, observation_date, observation_value, is_missing, stretch,
           min(source_raw_id) AS first_raw_id, max(source_raw_id) AS last_raw_id,
           count(*) AS payload_count
    FROM grouped
    GROUP BY ALL
)
SELECT series_id, observation_date, row_number() OVER arrival::INT AS version_no, observation_value,
       is_missing, first_raw_id, last_raw_id, payload_count,
       (observation_value::DECIMAL(19, 6) - lag(observation_value) OVER arrival)::DECIMAL(19, 6)
           AS value_change,
       lead(first_raw_id) OVER arrival IS NULL AS is_current
FROM versions
WINDOW arrival AS (PARTITION BY series_id, observation_date ORDER BY first_raw_id)
QUALIFY count(*) OVER (PARTITION BY series_id, observation_date) > 1
