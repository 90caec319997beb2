WITH first_build AS (
    SELECT count(*) AS n, count(*) FILTER (merge_action = 'INSERT') AS inserted,
           count(*) FILTER (merge_action = 'UPDATE') AS updated,
           (SELECT count(*) FROM ${monthly_measures}) AS staged
    FROM ${gold_build}
)
SELECT 1 AS build_no, n - inserted AS rows_before, staged AS rows_staged, inserted AS rows_inserted,
       updated AS rows_updated, n AS rows_after, inserted + updated AS rows_different
FROM first_build
UNION ALL
SELECT 2, n, staged, 0, 0, n, 0 FROM first_build
