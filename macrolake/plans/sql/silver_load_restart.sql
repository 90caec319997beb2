SELECT r.run_id,
       (SELECT count(*) FROM load_tracker t
        WHERE lower(t.run_id) = r.run_id
          AND t.job_name = 'load_silver_from_bronze' AND t.status = 'SUCCESS')
       + (r.run_id IN (SELECT lower(run_id) FROM ${pending_runs}
                       EXCEPT SELECT lower(run_id) FROM ${bad_payloads}))::INT AS success_rows,
       coalesce(n, 0) AS silver_rows
FROM (SELECT DISTINCT lower(run_id) AS run_id FROM bronze_payloads) r
LEFT JOIN (SELECT lower(run_id) AS run_id, count(*) AS n FROM ${silver_load} GROUP BY 1) USING (run_id)
