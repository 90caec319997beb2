SELECT date_trunc('hour', fetched_ts_utc) AS hour_start, count(*) AS response_count,
       count(*) - count(http_status_code) AS no_answer,
       count(*) FILTER (http_status_code = 429) AS throttled,
       count(*) FILTER (http_status_code >= 400 AND http_status_code <> 429) AS other_errors,
       count(*) FILTER (coalesce(http_status_code, 400) >= 400) / count(*) AS failure_rate
FROM (SELECT DISTINCT response_id, fetched_ts_utc, http_status_code FROM fetch_responses)
GROUP BY ALL
