-- Per scheduled job: runs, failures, unfinished runs and run-time spread in seconds.
SELECT jobname, count(*) AS runs,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE end_time IS NULL) AS unfinished,
       min(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS min_seconds,
       avg(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS avg_seconds,
       max(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS max_seconds
FROM job_run_details GROUP BY jobname
