WITH months AS ${numbered_months}, readings AS (
    UNPIVOT (SELECT economy_id, month_no, unemployment_rate, dff_avg, t10y2y_avg FROM months)
    ON unemployment_rate, dff_avg, t10y2y_avg INTO NAME indicator VALUE x
), pairs AS (
    SELECT m.economy_id, indicator, (m.month_no - r.month_no)::INT AS lead_months, x,
           m.cc_delinquency_rate AS y
    FROM months m JOIN readings r USING (economy_id)
    WHERE m.month_no - r.month_no BETWEEN 0 AND 12 AND m.cc_delinquency_rate IS NOT NULL
)
SELECT economy_id, indicator, lead_months, count(*) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)::DECIMAL(5, 4) AS correlation
FROM pairs
GROUP BY ALL
HAVING count(*) >= 8
