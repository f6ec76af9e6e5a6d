-- Per unknown client id: order rows, distinct ids, spend and units.
SELECT o.client_id, COUNT(*) AS order_rows, COUNT(DISTINCT o.id) AS distinct_orders,
       SUM(o.total) AS spend, CAST(SUM(o.quantity) AS BIGINT) AS units
FROM client_orders o
WHERE NOT EXISTS (SELECT 1 FROM client_registry r WHERE r.id = o.client_id)
GROUP BY o.client_id
