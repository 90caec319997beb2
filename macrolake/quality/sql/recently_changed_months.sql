SELECT economy_id, month_key, load_ts_utc,
       dense_rank() OVER (PARTITION BY economy_id ORDER BY load_ts_utc DESC)::INT AS load_rank,
       count(*) OVER (PARTITION BY economy_id, load_ts_utc) AS months_in_load,
       (year(load_ts_utc) * 12 + month(load_ts_utc) - month_no)::INT AS months_back
FROM ${numbered_months}
