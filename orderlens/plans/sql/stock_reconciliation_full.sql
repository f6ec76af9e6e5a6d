-- Units bought against units sold for every product in either table.
WITH b AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_bought FROM stock_orders WHERE product_id IS NOT NULL GROUP BY 1),
s AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_sold FROM client_orders WHERE product_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT COALESCE(b.product_id, s.product_id) AS product_id,
         CASE WHEN b.product_id IS NULL THEN 0 ELSE total_bought END AS total_bought,
         CASE WHEN s.product_id IS NULL THEN 0 ELSE total_sold END AS total_sold
  FROM b FULL OUTER JOIN s ON b.product_id = s.product_id
)
SELECT product_id, CAST(total_bought AS BIGINT) AS total_bought, CAST(total_sold AS BIGINT) AS total_sold,
       total_bought >= total_sold AS is_valid FROM j
