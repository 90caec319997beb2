-- Means are rounded in whole millionths, because avg() of decimals is a double here.
WITH points AS (
    SELECT economy_id, strftime(last_day(observation_date), '%Y%m%d')::BIGINT AS month_key, measure,
           observation_value AS v, (observation_value::DECIMAL(30, 6) * 1000000)::HUGEINT AS m
    FROM ${valid_observations} JOIN series_catalog USING (series_id)
), sums AS (
    SELECT economy_id, month_key, measure, sum(m) AS s, count(*)::HUGEINT AS n, max(v) AS largest
    FROM points
    GROUP BY ALL
), fractions AS (
    SELECT * FROM sums
    UNION ALL
    SELECT economy_id, month_key, 'yield spread', a.s * b.n - b.s * a.n, a.n * b.n, NULL
    FROM sums a JOIN sums b USING (economy_id, month_key)
    WHERE a.measure = 'dgs10_avg' AND b.measure = 'dgs2_avg'
), rounded AS (
    SELECT *,
           (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(30, 0) * 0.000001 AS mean_6,
           (sign(s) * ((2 * abs(s) + n * 10000) // (n * 20000)))::DECIMAL(30, 0) * 0.01 AS mean_2
    FROM fractions
)
SELECT economy_id, month_key,
       TRY_CAST(max(mean_6) FILTER (measure = 'dgs10_avg') AS DECIMAL(18, 6)) AS dgs10_avg,
       TRY_CAST(max(mean_6) FILTER (measure = 'dgs2_avg') AS DECIMAL(18, 6)) AS dgs2_avg,
       TRY_CAST(max(mean_6) FILTER (measure = 'yield spread') AS DECIMAL(18, 6)) AS t10y2y_avg,
       TRY_CAST(max(mean_6) FILTER (measure = 'dff_avg') AS DECIMAL(18, 6)) AS dff_avg,
       TRY_CAST(max(mean_6) FILTER (measure = 'sofr_avg') AS DECIMAL(18, 6)) AS sofr_avg,
       TRY_CAST(max(mean_2) FILTER (measure = 'cc_balance_avg') AS DECIMAL(18, 2)) AS cc_balance_avg,
       TRY_CAST(round(max(largest) FILTER (measure = 'consumer_credit_total'), 2) AS DECIMAL(18, 2))
           AS consumer_credit_total,
       TRY_CAST(round(max(largest) FILTER (measure = 'unemployment_rate'), 4) AS DECIMAL(10, 4))
           AS unemployment_rate,
       TRY_CAST(round(max(largest) FILTER (measure = 'cc_delinquency_rate'), 4) AS DECIMAL(10, 4))
           AS cc_delinquency_rate
FROM rounded
GROUP BY ALL
