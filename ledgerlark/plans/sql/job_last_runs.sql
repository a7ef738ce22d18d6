-- Each job's latest timed log row, ties by greater id.
SELECT job_name, id, run_at, status, message FROM (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY run_at DESC, id DESC) AS rn
  FROM cron_job_logs WHERE run_at IS NOT NULL) WHERE rn = 1
