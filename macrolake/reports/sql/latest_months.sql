SELECT economy_id, month_key,
       row_number() OVER (PARTITION BY economy_id ORDER BY month_key DESC)::INT AS recency,
       * EXCLUDE (economy_id, month_key)
FROM gold_monthly
QUALIFY recency <= 24
