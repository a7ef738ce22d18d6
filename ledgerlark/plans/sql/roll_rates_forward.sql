-- Sixty minutely runs of the rate job from 2026-07-01 12:00 UTC, step by step: each step
-- starts from the previous step's row unless the stored latest row is stamped later.
WITH RECURSIVE latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY base_currency, quote_currency
                                 ORDER BY fetched_at DESC, id DESC) AS rn
    FROM exchange_rates) WHERE rn = 1),
adj AS (SELECT DISTINCT base_currency, quote_currency, delta FROM rate_adjustments),
base AS (
  SELECT l.base_currency, l.quote_currency, l.rate AS r0, l.fetched_at AS f0,
         coalesce(a.delta, 0) AS d
  FROM latest l LEFT JOIN adj a
    ON a.base_currency = l.base_currency AND a.quote_currency = l.quote_currency),
steps AS (
  SELECT base_currency, quote_currency, 1 AS step,
         CAST(round(r0 * (1 + d), 6) AS DECIMAL(18,6)) AS rate,
         TIMESTAMPTZ '2026-07-01 12:00:00+00' AS fetched_at, r0, f0, d
  FROM base
  UNION ALL
  SELECT base_currency, quote_currency, step + 1,
         CAST(round(CASE WHEN fetched_at >= f0 THEN rate ELSE r0 END * (1 + d), 6) AS DECIMAL(18,6)),
         fetched_at + INTERVAL 1 MINUTE, r0, f0, d
  FROM steps WHERE step < 60)
SELECT base_currency, quote_currency, CAST(step AS INTEGER) AS step, rate, fetched_at FROM steps
