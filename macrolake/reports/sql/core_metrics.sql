UNPIVOT (SELECT economy_id, month_key, month_no,
                COLUMNS(['stress_index', 'unemployment_rate', 'cc_delinquency_rate',
                         'consumer_credit_total'])::DECIMAL(20, 4)
         FROM ${numbered_months})
ON COLUMNS(* EXCLUDE (economy_id, month_key, month_no)) INTO NAME metric VALUE metric_value
