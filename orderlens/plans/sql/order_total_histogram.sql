-- Order rows and amount per bucket of order total.
WITH b AS (
  SELECT total,
         CASE WHEN total >= 5000 THEN 5000 WHEN total >= 1000 THEN 1000 WHEN total >= 500 THEN 500
              WHEN total >= 250 THEN 250 WHEN total >= 100 THEN 100 WHEN total >= 50 THEN 50
              WHEN total >= 25 THEN 25 WHEN total >= 10 THEN 10 WHEN total >= 0 THEN 0 END::DOUBLE AS lower_bound
  FROM client_orders
)
SELECT lower_bound, total IS NULL AS is_null, COUNT(*) AS order_rows, SUM(total) AS amount
FROM b GROUP BY 1, 2
