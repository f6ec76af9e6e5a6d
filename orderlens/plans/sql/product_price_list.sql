-- Average unit price per product and its 10% discounted price, half-even to cents.
WITH per_product AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units, SUM(CAST(total AS DECIMAL(38, 10))) AS revenue
  FROM client_orders GROUP BY product_id
),
priced AS (
  SELECT product_id, units,
         CAST(round_even(CAST(CASE WHEN units <> 0 THEN revenue / units END AS DECIMAL(38, 10)), 2) AS DOUBLE) AS unit_price
  FROM per_product
)
SELECT product_id, units, unit_price,
       CAST(round_even(CAST(unit_price * 0.9 AS DECIMAL(38, 10)), 2) AS DOUBLE) AS discounted_price
FROM priced
