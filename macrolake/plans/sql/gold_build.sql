WITH changed AS (
    SELECT m.*, stress_index
    FROM ${monthly_measures} m JOIN ${monthly_stress_index} USING (economy_id, month_key)
    EXCEPT
    SELECT * EXCLUDE (load_ts_utc) FROM gold_monthly
)
SELECT changed.*, TIMESTAMP '2026-04-01' AS load_ts_utc,
       if(g.load_ts_utc IS NULL, 'INSERT', 'UPDATE') AS merge_action
FROM changed LEFT JOIN gold_monthly g USING (economy_id, month_key)
UNION ALL
SELECT *, 'NONE' FROM gold_monthly ANTI JOIN changed USING (economy_id, month_key)
