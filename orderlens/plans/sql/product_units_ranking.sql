-- Units sold per product over all client orders.
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS orders_count
FROM client_orders
GROUP BY product_id
