-- Discount prices for the ten best sellers of the last six months of data.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders),
recent AS (
  SELECT * FROM o WHERE ts >= (SELECT MAX(ts) FROM o) - INTERVAL 6 MONTH
),
per_product AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS total_items_sold,
         COUNT(*) AS total_registered_sales, SUM(CAST(total AS DECIMAL(38, 10))) AS revenue
  FROM recent GROUP BY product_id
),
best AS (
  SELECT * FROM per_product ORDER BY total_items_sold DESC NULLS LAST, product_id LIMIT 10
),
priced AS (
  SELECT *, CAST(round_even(CAST(CASE WHEN total_items_sold <> 0 THEN revenue / total_items_sold END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS unit_product_price
  FROM best
)
SELECT product_id, total_items_sold, total_registered_sales, unit_product_price,
       CAST(round_even(CAST(unit_product_price * 0.9 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS new_unit_product_price
FROM priced
