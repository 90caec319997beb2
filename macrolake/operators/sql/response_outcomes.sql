-- One row per distinct landed response, with the reason it fails or its number of elements.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN http_status_code IS NULL THEN 'no_response'
                WHEN http_status_code >= 400 THEN 'http_error'
                WHEN json_type(TRY_CAST(response_json AS JSON)) IS DISTINCT FROM 'OBJECT'
                    THEN 'bad_json'
           END AS reason
    FROM fetch_responses
)
SELECT * REPLACE (regexp_replace(source_url, 'api_key=[^&]*', 'api_key=REDACTED', 'g') AS source_url),
       CASE WHEN reason IS NULL
            THEN coalesce(json_array_length(TRY_CAST(response_json AS JSON), '$.observations'), 0)
       END::BIGINT AS api_observation_count
FROM checked
