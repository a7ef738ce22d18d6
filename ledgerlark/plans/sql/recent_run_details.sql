-- The ten latest scheduler runs, null start times first, ties by greater runid.
SELECT CAST(row_number() OVER (ORDER BY start_time DESC NULLS FIRST, runid DESC) AS INTEGER) AS rank,
       jobname, status, return_message, start_time
FROM job_run_details
ORDER BY start_time DESC NULLS FIRST, runid DESC LIMIT 10
