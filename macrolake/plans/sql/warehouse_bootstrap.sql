WITH filled AS (
    SELECT 'bronze' AS layer, 'bronze_payloads' AS table_name, (SELECT count(*) FROM bronze_payloads) AS n,
           list_value(*COLUMNS(*)) AS counts
    FROM (SELECT count(COLUMNS(*)) FROM bronze_payloads)
    UNION ALL
    SELECT 'silver', 'silver_series', (SELECT count(*) FROM silver_series), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM silver_series)
    UNION ALL
    SELECT 'silver', 'silver_observations', (SELECT count(*) FROM silver_observations),
           list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM silver_observations)
    UNION ALL
    SELECT 'gold', 'dim_date', (SELECT count(*) FROM dim_date), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM dim_date)
    UNION ALL
    SELECT 'gold', 'gold_monthly', (SELECT count(*) FROM gold_monthly), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM gold_monthly)
    UNION ALL
    SELECT 'ops', 'run_log', (SELECT count(*) FROM run_log), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM run_log)
    UNION ALL
    SELECT 'ops', 'load_tracker', (SELECT count(*) FROM load_tracker), list_value(*COLUMNS(*))
    FROM (SELECT count(COLUMNS(*)) FROM load_tracker)
)
SELECT layer, table_name, len(counts)::INT AS column_count, n AS row_count,
       (n * len(counts) - list_sum(counts))::BIGINT AS null_cells
FROM filled
