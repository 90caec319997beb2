WITH latest AS (
    SELECT *
    FROM (SELECT 'metadata' AS endpoint, series_id, response_id, reason FROM ${metadata_outcomes}
          UNION ALL
          SELECT 'observations', series_id, response_id, reason FROM ${response_outcomes})
    JOIN (SELECT 'metadata' AS endpoint, response_id, http_status_code FROM metadata_responses
          UNION
          SELECT 'observations', response_id, http_status_code FROM fetch_responses)
        USING (endpoint, response_id)
    QUALIFY response_id = max(response_id) OVER (PARTITION BY endpoint, series_id)
), expected AS (
    SELECT DISTINCT series_id, unnest(['metadata', 'observations']) AS endpoint FROM latest
), tests AS (
    SELECT series_id, endpoint, if(response_id IS NULL, 'no_response', reason) AS error_type,
           http_status_code
    FROM expected LEFT JOIN latest USING (series_id, endpoint)
)
SELECT series_id, endpoint, error_type,
       'Series ' || series_id || ': ' ||
       CASE error_type WHEN 'no_response' THEN 'the source did not answer'
                       WHEN 'http_error' THEN 'the source answered with status ' || http_status_code
                       WHEN 'bad_json' THEN 'the body is not a well-formed JSON object'
                       ELSE 'the body describes no series'
       END AS error_message
FROM tests
WHERE error_type IS NOT NULL
QUALIFY endpoint = min(endpoint) OVER (PARTITION BY series_id)
