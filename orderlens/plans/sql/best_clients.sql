-- Ten clients with the highest rounded spend, ranked before joining to the registry.
WITH per_client AS (
  SELECT client_id, COUNT(*) AS total_transactions,
         CAST(round_even(SUM(CAST(total AS DECIMAL(38, 10))), 2) AS DOUBLE) AS total_amount,
         CAST(SUM(quantity) AS BIGINT) AS total_products
  FROM client_orders GROUP BY client_id
),
best AS (
  SELECT * FROM per_client
  ORDER BY total_amount DESC NULLS LAST, total_transactions, client_id NULLS FIRST LIMIT 10
)
SELECT b.client_id, r.name, r.gender, r.country, r.registration_date,
       b.total_transactions, b.total_amount, b.total_products
FROM best b JOIN client_registry r ON r.id = b.client_id
