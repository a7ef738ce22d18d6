-- Rate rows within the thirty-day retention, repeats kept.
SELECT * FROM exchange_rates
WHERE fetched_at IS NULL OR fetched_at >= TIMESTAMPTZ '2026-06-01 12:00:00+00'
