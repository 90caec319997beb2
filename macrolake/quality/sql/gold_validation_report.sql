WITH unreconciled AS (
    SELECT economy_id, count(*) FILTER (verdict <> 'match') AS cells
    FROM ${reconcile_measures}
    GROUP BY economy_id
), counts AS (
    SELECT economy_id, count(*) AS month_count,
           count(*) FILTER (month_key NOT IN (SELECT date_key FROM dim_date)) AS missing_calendar_keys,
           count(*) FILTER (NOT within_tolerance) AS spread_mismatches,
           count(cc_delinquency_rate) FILTER (month_key // 100 % 100 NOT IN (3, 6, 9, 12))
               AS off_quarter_end,
           count(coalesce(g.dgs10_avg, dff_avg)) FILTER (
               consumer_credit_total IS NULL OR unemployment_rate IS NULL OR cc_delinquency_rate IS NULL
           ) AS lagging_months,
           coalesce(any_value(cells), 0) AS unreconciled_cells
    FROM gold_monthly g
    LEFT JOIN ${reconcile_spread} USING (economy_id, month_key)
    LEFT JOIN unreconciled USING (economy_id)
    GROUP BY economy_id
)
SELECT *, missing_calendar_keys = 0 AND spread_mismatches = 0 AND unreconciled_cells = 0 AS passed
FROM counts
