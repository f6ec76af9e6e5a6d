-- Month-end running stock balance per product.
WITH st AS (
  SELECT product_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END) AS DATE) AS month, quantity FROM stock_orders
),
so AS (
  SELECT product_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END) AS DATE) AS month, quantity FROM client_orders
),
u AS (
  SELECT product_id, month, quantity AS bought, 0 AS sold FROM st
  WHERE month IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
  UNION ALL
  SELECT product_id, month, 0, quantity FROM so
  WHERE month IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
),
m AS (SELECT product_id, month, CAST(SUM(bought) AS BIGINT) AS bought, CAST(SUM(sold) AS BIGINT) AS sold FROM u GROUP BY 1, 2)
SELECT product_id, month, bought, sold,
       CAST(SUM(bought - sold) OVER (PARTITION BY product_id ORDER BY month) AS BIGINT) AS balance
FROM m
