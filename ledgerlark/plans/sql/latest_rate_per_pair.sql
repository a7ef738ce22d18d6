-- Each pair's row with the greatest fetched_at, ties broken by the greater id.
SELECT id, base_currency, quote_currency, rate, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY base_currency, quote_currency
                               ORDER BY fetched_at DESC, id DESC) AS rn
  FROM exchange_rates) WHERE rn = 1
