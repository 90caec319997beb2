WITH stressed AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY economy_id ORDER BY month_no) AS episode
    FROM ${numbered_months}
    WHERE stress_index > 0
), episodes AS (
    SELECT economy_id, min(month_key) AS start_month_key, max(month_key) AS end_month_key,
           count(*)::INT AS month_count, max(stress_index) AS peak_index,
           first(month_key ORDER BY stress_index DESC, month_key) AS peak_month_key
    FROM stressed
    GROUP BY economy_id, episode
)
SELECT *, NOT EXISTS (SELECT 1 FROM gold_monthly g
                      WHERE g.economy_id = episodes.economy_id AND g.month_key > end_month_key
                        AND g.stress_index IS NOT NULL) AS is_ongoing
FROM episodes
