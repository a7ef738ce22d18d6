-- Pairs whose every row is older than the 30-day cutoff 2026-06-01 12:00 UTC.
SELECT base_currency, quote_currency, max(fetched_at) AS last_fetched_at, count(*) AS rows_deleted
FROM exchange_rates GROUP BY base_currency, quote_currency
HAVING max(fetched_at) < TIMESTAMPTZ '2026-06-01 12:00:00+00'
