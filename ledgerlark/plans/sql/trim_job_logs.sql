-- Log rows within the seven-day retention, and rows without a run time.
SELECT * FROM cron_job_logs
WHERE run_at IS NULL OR run_at >= TIMESTAMPTZ '2026-06-24 12:00:00+00'
