WITH outcomes AS ${response_outcomes}, runs AS (
    SELECT run_id, count(*) - count(reason) AS good, count(reason) AS failed
    FROM outcomes
    GROUP BY run_id
)
SELECT run_id, 'series' AS kind, response_id, series_id,
       if(reason IS NULL, 'SUCCESS', 'FAILED') AS status,
       if(reason IS NULL, http_status_code, NULL) AS http_status_code,
       api_observation_count AS row_count, NULL AS run_message
FROM outcomes
UNION ALL
SELECT run_id, 'start', NULL, NULL, 'STARTED', NULL, NULL, 'Series count: ' || (good + failed)
FROM runs
UNION ALL
SELECT run_id, 'end', NULL, NULL, if(failed = 0, 'SUCCESS', 'FAILED'), NULL, good,
       'Completed. success_count=' || good || ', error_count=' || failed
FROM runs
