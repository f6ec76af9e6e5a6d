-- Client orders without exact copies.
SELECT DISTINCT id, client_id, product_id, quantity, total, timestamp FROM client_orders
