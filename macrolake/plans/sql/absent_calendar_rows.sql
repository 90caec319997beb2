-- Calendar rows for the days of `span`, which the including query supplies, that are not stored.
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS calendar_date, year(d)::SMALLINT AS year_num,
       quarter(d)::TINYINT AS quarter_num, month(d)::TINYINT AS month_num, monthname(d) AS month_name,
       d - dayofweek(d)::INT AS week_start_date, d = last_day(d) AS is_month_end
FROM (SELECT unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS d FROM span)
WHERE d NOT IN (SELECT calendar_date FROM dim_date)
