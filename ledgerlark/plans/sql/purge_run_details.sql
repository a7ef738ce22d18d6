-- Runs kept after deleting those that ended before 2026-06-24 12:00 UTC.
SELECT * FROM job_run_details
WHERE end_time IS NULL OR end_time >= TIMESTAMPTZ '2026-06-24 12:00:00+00'
