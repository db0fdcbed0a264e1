-- Attempts, latest outcome and whether each requested (report, as_of) still needs a run.
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY report, as_of ORDER BY attempt DESC, run_id DESC) AS rn
  FROM report_runs
)
SELECT report, as_of,
       CAST(COUNT(*) AS BIGINT) AS attempts,
       MAX(CASE WHEN rn = 1 THEN attempt END) AS latest_attempt,
       MAX(CASE WHEN rn = 1 THEN run_id END) AS latest_run_id,
       MAX(CASE WHEN rn = 1 THEN status END) AS latest_status,
       NOT coalesce(MAX(CASE WHEN rn = 1 THEN status END) = 'done', false) AS needs_run,
       MIN(requested_at) AS first_requested_at,
       MAX(requested_at) AS last_requested_at
FROM r
GROUP BY 1, 2
