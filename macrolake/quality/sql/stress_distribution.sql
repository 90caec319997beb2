SELECT economy_id, count(*) AS month_count, count(stress_index) AS non_null_stress_rows,
       min(stress_index) AS min_stress, max(stress_index) AS max_stress,
       avg(stress_index) AS avg_stress
FROM gold_monthly
GROUP BY economy_id
