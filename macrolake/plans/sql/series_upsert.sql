WITH incoming AS (
    SELECT DISTINCT series_id, coalesce(series_name, series_id) AS series_name,
           coalesce(native_frequency, 'U') AS native_frequency, units, seasonal_adjustment,
           coalesce(source_name, 'FRED') AS source
    FROM bronze_payloads LEFT JOIN series_catalog USING (series_id)
    WHERE run_id IN (SELECT run_id FROM ${pending_runs})
), changed AS (
    SELECT * FROM incoming
    EXCEPT
    SELECT * EXCLUDE (last_refreshed_ts_utc) FROM silver_series
)
SELECT *, TIMESTAMP '2026-04-01' AS last_refreshed_ts_utc,
       if(series_id IN (SELECT series_id FROM silver_series), 'UPDATE', 'INSERT') AS merge_action
FROM changed
UNION ALL
SELECT *, 'NONE' FROM silver_series ANTI JOIN changed USING (series_id)
