SELECT month_key,
       row_number() OVER (PARTITION BY month_key ORDER BY stress_index DESC, economy_id)::INT
           AS stress_rank,
       economy_id, stress_index,
       count(*) OVER (PARTITION BY month_key) AS economies_scored,
       count(*) FILTER (stress_index > 0) OVER (PARTITION BY month_key) AS economies_above_normal
FROM gold_monthly
WHERE stress_index IS NOT NULL
QUALIFY stress_rank <= 10
