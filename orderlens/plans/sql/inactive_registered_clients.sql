-- Registered ids with no order.
SELECT id, COUNT(*) AS records FROM client_registry r
WHERE NOT EXISTS (SELECT 1 FROM client_orders o WHERE o.client_id = r.id)
GROUP BY id
