-- Units bought against units sold for products in both tables.
WITH b AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_bought FROM stock_orders WHERE product_id IS NOT NULL GROUP BY 1),
s AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_sold FROM client_orders WHERE product_id IS NOT NULL GROUP BY 1)
SELECT b.product_id, total_bought, total_sold, total_bought >= total_sold AS is_valid
FROM b JOIN s ON b.product_id = s.product_id
