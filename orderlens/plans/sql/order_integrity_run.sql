-- Rows per report, as written by the integrity job.
WITH
r_best_clients AS (WITH per_client AS (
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
FROM best b JOIN client_registry r ON r.id = b.client_id),
r_invalid_client_orders AS (SELECT o.client_id AS invalid_client_id, o.id AS order_id
FROM client_orders o
WHERE NOT EXISTS (SELECT 1 FROM client_registry r WHERE r.id = o.client_id)),
r_stock_reconciliation AS (WITH b AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_bought FROM stock_orders WHERE product_id IS NOT NULL GROUP BY 1),
s AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_sold FROM client_orders WHERE product_id IS NOT NULL GROUP BY 1)
SELECT b.product_id, total_bought, total_sold, total_bought >= total_sold AS is_valid
FROM b JOIN s ON b.product_id = s.product_id)
SELECT 'best_clients' AS report, COUNT(*) AS rows FROM r_best_clients
UNION ALL SELECT 'invalid_client_orders', COUNT(*) FROM r_invalid_client_orders
UNION ALL SELECT 'stock_reconciliation', COUNT(*) FROM r_stock_reconciliation
UNION ALL SELECT 'stock_reconciliation_invalid', COUNT(*) FILTER (WHERE NOT is_valid) FROM r_stock_reconciliation
