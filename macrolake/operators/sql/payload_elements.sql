-- Every element of every payload that is JSON, typed where that is possible.
WITH arrays AS (
    SELECT raw_id, run_id, series_id, ingestion_ts_utc,
           json_extract(TRY_CAST(response_json AS JSON), '$.observations[*]') AS elements
    FROM bronze_payloads
), exploded AS (
    SELECT * EXCLUDE (elements),
           (generate_subscripts(elements, 1) - 1)::INT AS element_pos,
           unnest(elements) AS element
    FROM arrays
), texts AS (
    SELECT * EXCLUDE (element), element ->> 'date' AS date_text, element ->> 'value' AS value_text
    FROM exploded
)
SELECT * EXCLUDE (value_text),
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN TRY_CAST(date_text AS DATE)
       END AS observation_date,
       CASE WHEN regexp_full_match(value_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(value_text AS DECIMAL(18, 6))
       END AS observation_value,
       value_text IS NOT DISTINCT FROM '.' AS is_missing
FROM texts
