SELECT economy_id, month_key, cc_delinquency_rate, calendar_date, quarter_num, month_num,
       month_num NOT IN (3, 6, 9, 12) AS off_quarter_end
FROM gold_monthly LEFT JOIN dim_date ON date_key = month_key
WHERE cc_delinquency_rate IS NOT NULL
