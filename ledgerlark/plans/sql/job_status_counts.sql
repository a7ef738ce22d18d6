-- Log rows per job and status with first and last run time.
SELECT job_name, status, count(*) AS runs, min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM cron_job_logs GROUP BY job_name, status
