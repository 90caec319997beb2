SELECT economy_id, metric, month_key,
       (max(month_no) OVER (PARTITION BY economy_id, metric) - month_no)::INT AS months_before_latest,
       metric_value
FROM ${core_metrics}
QUALIFY months_before_latest < 12
