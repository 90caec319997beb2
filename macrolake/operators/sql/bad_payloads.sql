WITH offenders AS (
    SELECT raw_id, count(*) AS bad_dates, arg_min(date_text, element_pos) AS first_bad_date
    FROM ${payload_elements}
    WHERE date_text IS NOT NULL AND observation_date IS NULL
    GROUP BY raw_id
)
SELECT raw_id, run_id, series_id,
       CASE WHEN json_type(TRY_CAST(response_json AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN offenders.bad_dates > 0 THEN 'bad_date'
       END AS reason,
       coalesce(offenders.bad_dates, 0) AS bad_dates,
       first_bad_date,
       count(*) OVER (PARTITION BY run_id) AS run_payloads
FROM bronze_payloads LEFT JOIN offenders USING (raw_id)
QUALIFY reason IS NOT NULL
