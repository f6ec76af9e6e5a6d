-- Order rows and revenue per calendar month, with growth over the previous month with orders.
WITH m AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, COUNT(*) AS order_rows,
         SUM(CAST(total AS DECIMAL(38, 10))) AS revenue
  FROM (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders) WHERE ts IS NOT NULL GROUP BY 1
),
g AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS previous_revenue FROM m)
SELECT month, order_rows, CAST(revenue AS DOUBLE) AS revenue, CAST(previous_revenue AS DOUBLE) AS previous_revenue,
       CASE WHEN previous_revenue <> 0 THEN CAST((revenue - previous_revenue) AS DOUBLE) / CAST(previous_revenue AS DOUBLE) END AS growth
FROM g
