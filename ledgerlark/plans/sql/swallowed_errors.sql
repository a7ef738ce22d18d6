-- Error log rows whose matching scheduler run, the latest run of the same schedule to start at
-- or before the error (schedule 'check-low-stock' logs as 'job_check_low_stock'), succeeded and
-- had not ended before the error.
WITH r AS (
  SELECT *, 'job_' || replace(jobname, '-', '_') AS job_name FROM job_run_details),
e AS (SELECT * FROM cron_job_logs WHERE status = 'error' AND run_at IS NOT NULL),
pairs AS (
  SELECT e.id AS log_id, e.run_at AS logged_at, e.message AS error_message, r.*,
         row_number() OVER (PARTITION BY e.id, e.run_at, e.message
                            ORDER BY r.start_time DESC, r.runid DESC) AS rn
  FROM e JOIN r ON r.job_name = e.job_name AND r.start_time <= e.run_at)
SELECT runid, jobid, jobname, start_time, end_time, return_message, log_id, logged_at,
       error_message, (epoch_us(logged_at) - epoch_us(start_time)) / 1e6 AS seconds_after_start
FROM pairs WHERE rn = 1 AND status = 'succeeded' AND logged_at <= end_time
