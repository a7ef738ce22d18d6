-- One new rate per pair: latest rate x (1 + delta) half-up to 6 places, at the run time;
-- ids continue above the greatest stored id in pair order.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY base_currency, quote_currency
                                 ORDER BY fetched_at DESC, id DESC) AS rn
    FROM exchange_rates) WHERE rn = 1),
adj AS (SELECT DISTINCT base_currency, quote_currency, delta FROM rate_adjustments),
stepped AS (
  SELECT l.base_currency, l.quote_currency,
         CAST(round(l.rate * (1 + coalesce(a.delta, 0)), 6) AS DECIMAL(18,6)) AS rate
  FROM latest l LEFT JOIN adj a
    ON a.base_currency = l.base_currency AND a.quote_currency = l.quote_currency)
SELECT (SELECT coalesce(max(id), 0) FROM exchange_rates)
         + row_number() OVER (ORDER BY base_currency, quote_currency) AS id,
       base_currency, quote_currency, rate,
       TIMESTAMPTZ '2026-07-01 12:00:00+00' AS fetched_at
FROM stepped
