WITH observations AS (
    SELECT *, count(observation_date) OVER (PARTITION BY series_id, observation_date) AS copies
    FROM silver_observations
), attempts AS (
    SELECT *, count(*) OVER (PARTITION BY lower(run_id), job_name, status) AS copies FROM load_tracker
)
SELECT 'observation_key' AS rule_name, 'silver_observations' AS table_name, count(*) AS rows_checked,
       count(*) FILTER (copies > 1) AS violations
FROM observations
UNION ALL
SELECT 'observation_date', 'silver_observations', count(*), count(*) - count(observation_date)
FROM observations
UNION ALL
SELECT 'observation_series', 'silver_observations', count(*),
       count(*) FILTER (series_id NOT IN (SELECT series_id FROM silver_series))
FROM observations
UNION ALL
SELECT 'observation_payload', 'silver_observations', count(*),
       count(source_raw_id) FILTER (source_raw_id NOT IN (SELECT raw_id FROM bronze_payloads))
FROM observations
UNION ALL
SELECT 'fact_calendar', 'gold_monthly', count(*),
       count(*) FILTER (month_key NOT IN (SELECT date_key FROM dim_date))
FROM gold_monthly
UNION ALL
SELECT 'tracker_status', 'load_tracker', count(*),
       count(*) FILTER (status NOT IN ('STARTED', 'SUCCESS', 'FAILED', 'PARTIAL'))
FROM attempts
UNION ALL
SELECT 'tracker_key', 'load_tracker', count(*), count(*) FILTER (copies > 1) FROM attempts
UNION ALL
SELECT 'series_name_length', 'silver_series', count(*), count(*) FILTER (length(series_name) > 255)
FROM silver_series
UNION ALL
SELECT 'url_length', 'bronze_payloads', count(*), count(*) FILTER (length(source_url) > 500)
FROM bronze_payloads
UNION ALL
SELECT 'message_length', 'run_log', count(*), count(*) FILTER (length(message) > 2000) FROM run_log
