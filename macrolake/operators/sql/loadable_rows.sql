-- The staged rows of the pending runs that have no bad payload.
SELECT *
FROM ${staged_rows}
WHERE run_id IN (SELECT run_id FROM ${pending_runs})
  AND lower(run_id) NOT IN (SELECT lower(run_id) FROM ${bad_payloads})
