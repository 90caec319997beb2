-- The limit is tested in whole millionths, and in floating point only where those overflow.
WITH levels AS (
    SELECT *, (observation_value::DECIMAL(30, 6) * 1000000)::HUGEINT AS x FROM ${one_value_per_date}
), baselines AS (
    SELECT *, list(x) OVER (PARTITION BY series_id ORDER BY observation_date
                            ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS earlier
    FROM levels
    QUALIFY len(earlier) = 30 AND list_min(earlier) < list_max(earlier)
), centred AS (
    SELECT *, 30 * x - list_sum(earlier) AS distance, [30 * e - list_sum(earlier) FOR e IN earlier] AS others
    FROM baselines
)
SELECT series_id, observation_date, observation_value,
       distance / list_stddev_samp(others) AS deviation
FROM centred
WHERE coalesce(TRY(distance * distance * 29 > 16 * list_reduce([d * d FOR d IN others], lambda a, b: a + b)),
               abs(deviation) > 4)
