-- Each month's change in revenue by new and lost products, volumes and prices.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders),
m AS (SELECT product_id, CAST(date_trunc('month', ts) AS DATE) AS month, SUM(quantity)::DOUBLE AS u, SUM(total) AS r
      FROM o WHERE ts IS NOT NULL AND quantity > 0 AND total IS NOT NULL GROUP BY 1, 2),
months AS (SELECT DISTINCT month FROM m),
compared AS (SELECT a.month, CAST(a.month - INTERVAL 1 MONTH AS DATE) AS past FROM months a JOIN months b ON b.month = a.month - INTERVAL 1 MONTH),
now AS (SELECT c.month, m.product_id, u, r FROM m JOIN compared c ON m.month = c.month),
old AS (SELECT c.month, m.product_id, u, r FROM m JOIN compared c ON m.month = c.past)
SELECT month,
       SUM(coalesce(n.r, 0) - coalesce(o.r, 0)) AS revenue_change,
       coalesce(SUM(n.r) FILTER (o.r IS NULL), 0) AS added_products,
       -coalesce(SUM(o.r) FILTER (n.r IS NULL), 0) AS lost_products,
       coalesce(SUM((n.u - o.u) * (o.r / o.u)), 0) AS volume_effect,
       coalesce(SUM((n.r / n.u - o.r / o.u) * n.u), 0) AS price_effect
FROM now n FULL JOIN old o USING (month, product_id) GROUP BY month
