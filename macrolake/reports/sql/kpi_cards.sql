SELECT economy_id, metric, month_key AS latest_month_key, metric_value AS latest_value,
       lag(month_key) OVER months AS previous_month_key,
       lag(metric_value) OVER months AS previous_value,
       metric_value - lag(metric_value) OVER months AS value_change
FROM ${core_metrics}
WINDOW months AS (PARTITION BY economy_id, metric ORDER BY month_key)
QUALIFY lead(month_key) OVER months IS NULL
