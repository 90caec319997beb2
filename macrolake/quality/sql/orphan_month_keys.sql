SELECT month_key, count(*) AS fact_rows, min(economy_id) AS first_economy_id
FROM gold_monthly
WHERE month_key NOT IN (SELECT date_key FROM dim_date)
GROUP BY month_key
