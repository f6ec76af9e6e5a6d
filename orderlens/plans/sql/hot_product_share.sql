-- Twenty products with most order rows, with their share and running share.
WITH per_product AS (SELECT product_id, COUNT(*) AS order_rows FROM client_orders GROUP BY product_id),
best AS (
  SELECT CAST(row_number() OVER (ORDER BY order_rows DESC, product_id) AS INTEGER) AS rank, product_id, order_rows,
         order_rows / (SELECT COUNT(*) FROM client_orders)::DOUBLE AS share
  FROM per_product QUALIFY rank <= 20
)
SELECT rank, product_id, order_rows, share, SUM(share) OVER (ORDER BY rank) AS cumulative_share FROM best
