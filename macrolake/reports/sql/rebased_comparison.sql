WITH cells AS (
    UNPIVOT (SELECT economy_id, month_key,
                    COLUMNS(['unemployment_rate', 'cc_delinquency_rate', 'consumer_credit_total',
                             'cc_balance_avg', 'dff_avg'])::DECIMAL(22, 6)
             FROM ${numbered_months}
             QUALIFY month_no > max(month_no) OVER (PARTITION BY economy_id) - 36)
    ON COLUMNS(* EXCLUDE (economy_id, month_key)) INTO NAME metric VALUE metric_value
), bases AS (
    SELECT economy_id, metric, min(month_key) AS base_month_key,
           arg_min(metric_value, month_key) AS base
    FROM cells
    GROUP BY ALL
)
SELECT economy_id, metric, month_key, base_month_key, metric_value,
       if(base > 0, 100 * metric_value::DOUBLE / base::DOUBLE, NULL) AS rebased
FROM cells JOIN bases USING (economy_id, metric)
