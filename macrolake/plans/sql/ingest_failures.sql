SELECT response_id, run_id, series_id, http_status_code, source_url, reason,
       bool_or(reason IS NULL) OVER (PARTITION BY run_id, series_id) AS recovered,
       'Series ' || series_id || ': ' ||
       CASE reason WHEN 'no_response' THEN 'the source did not answer'
                   WHEN 'http_error' THEN 'the source answered with status ' || http_status_code
                   ELSE 'the body is not a well-formed JSON object'
       END AS message
FROM ${response_outcomes}
QUALIFY reason IS NOT NULL
