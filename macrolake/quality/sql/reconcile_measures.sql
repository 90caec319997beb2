WITH sides AS (
    SELECT 'silver' AS side, * EXCLUDE (t10y2y_avg) FROM ${monthly_measures}
    UNION ALL
    SELECT 'gold', * EXCLUDE (t10y2y_avg, stress_index, load_ts_utc) FROM gold_monthly
), cells AS (
    UNPIVOT (SELECT side, economy_id, month_key,
                    COLUMNS(* EXCLUDE (side, economy_id, month_key))::DECIMAL(22, 6)
             FROM sides)
    ON COLUMNS(* EXCLUDE (side, economy_id, month_key)) INTO NAME measure VALUE v
), pairs AS (
    SELECT economy_id, month_key, measure, max(v) FILTER (side = 'silver') AS silver_value,
           max(v) FILTER (side = 'gold') AS gold_value
    FROM cells
    GROUP BY ALL
)
SELECT *, silver_value - gold_value AS difference,
       CASE WHEN gold_value IS NULL THEN 'silver_only'
            WHEN silver_value IS NULL THEN 'gold_only'
            WHEN silver_value = gold_value THEN 'match'
            ELSE 'differs'
       END AS verdict
FROM pairs
