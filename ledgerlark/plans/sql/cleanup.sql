-- Rows kept and deleted by the 7-day log and 30-day rate retention at 2026-07-01 12:00 UTC.
SELECT 'cron_job_logs' AS table_name,
       count(*) FILTER (WHERE run_at IS NULL OR run_at >= TIMESTAMPTZ '2026-06-24 12:00:00+00') AS rows_kept,
       count(*) FILTER (WHERE run_at < TIMESTAMPTZ '2026-06-24 12:00:00+00') AS rows_deleted
FROM cron_job_logs
UNION ALL
SELECT 'exchange_rates',
       count(*) FILTER (WHERE fetched_at IS NULL OR fetched_at >= TIMESTAMPTZ '2026-06-01 12:00:00+00'),
       count(*) FILTER (WHERE fetched_at < TIMESTAMPTZ '2026-06-01 12:00:00+00')
FROM exchange_rates
