-- The eight latest rate rows overall, ties by greater id.
SELECT CAST(row_number() OVER (ORDER BY fetched_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank, *
FROM exchange_rates
ORDER BY fetched_at DESC NULLS FIRST, id DESC LIMIT 8
