-- Current rate per pair once the whole history is consumed: greatest fetched_at, then id.
SELECT base_currency, quote_currency, id, rate, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY base_currency, quote_currency
                               ORDER BY fetched_at DESC, id DESC) AS rn
  FROM exchange_rates) WHERE rn = 1
