-- Every order row whose client is null or unknown to the registry.
SELECT o.client_id AS invalid_client_id, o.id AS order_id
FROM client_orders o
WHERE NOT EXISTS (SELECT 1 FROM client_registry r WHERE r.id = o.client_id)
