-- How many clients placed exactly N orders.
WITH per_client AS (SELECT client_id, COUNT(*) AS purchases_count FROM client_orders GROUP BY client_id)
SELECT purchases_count, COUNT(client_id) AS clients_count FROM per_client GROUP BY purchases_count
