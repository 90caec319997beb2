-- One row per distinct metadata response, with the reason it is unusable or what it says.
WITH parsed AS (
    SELECT DISTINCT series_id, response_id, http_status_code,
           TRY_CAST(response_json AS JSON) AS body,
           TRY_CAST(response_json AS JSON) -> '$.seriess[0]' AS head
    FROM metadata_responses
)
SELECT series_id, response_id,
       head ->> 'title' AS metric_name,
       coalesce(nullif(head ->> 'frequency_short', ''), head ->> 'frequency') AS native_frequency,
       head ->> 'units' AS units,
       coalesce(nullif(head ->> 'seasonal_adjustment_short', ''), head ->> 'seasonal_adjustment')
           AS seasonal_adjustment,
       CASE WHEN http_status_code IS NULL THEN 'no_response'
            WHEN http_status_code >= 400 THEN 'http_error'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN head IS NULL THEN 'no_metadata'
       END AS reason
FROM parsed
