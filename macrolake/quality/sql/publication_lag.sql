SELECT economy_id, month_key, (dgs10_avg IS NOT NULL)::INT AS has_rates,
       (consumer_credit_total IS NOT NULL)::INT AS has_total_sl,
       (unemployment_rate IS NOT NULL)::INT AS has_unrate,
       (cc_delinquency_rate IS NOT NULL)::INT AS has_delinq
FROM gold_monthly
WHERE coalesce(dgs10_avg, dff_avg) IS NOT NULL AND has_total_sl + has_unrate + has_delinq < 3
QUALIFY row_number() OVER (PARTITION BY economy_id ORDER BY month_key DESC) <= 50
