SELECT economy_id, month_key, calendar_date, year_num, quarter_num, month_num, month_name,
       g.* EXCLUDE (economy_id, month_key)
FROM gold_monthly g JOIN dim_date ON date_key = month_key
