-- The ten latest job log rows, null run times first, ties by greater id.
SELECT CAST(row_number() OVER (ORDER BY run_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank, *
FROM cron_job_logs
ORDER BY run_at DESC NULLS FIRST, id DESC LIMIT 10
