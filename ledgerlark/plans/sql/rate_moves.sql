-- Each pair's latest rate next to its previous observation (greatest fetched_at, then id).
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY base_currency, quote_currency
                               ORDER BY fetched_at DESC, id DESC) AS n
  FROM (SELECT DISTINCT * FROM exchange_rates))
SELECT a.base_currency, a.quote_currency, a.fetched_at, a.rate,
       b.fetched_at AS previous_fetched_at, b.rate AS previous_rate,
       CAST(a.rate - b.rate AS DECIMAL(18,6)) AS change,
       CAST(CASE WHEN b.rate <> 0 THEN round((a.rate - b.rate) / b.rate * 100, 4) END AS DOUBLE) AS change_pct
FROM r a LEFT JOIN r b
  ON b.base_currency = a.base_currency AND b.quote_currency = a.quote_currency AND b.n = 2
WHERE a.n = 1
