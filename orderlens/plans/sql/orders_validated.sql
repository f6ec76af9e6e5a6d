-- Typed orders with the first validation problem of each row.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS order_ts FROM client_orders)
SELECT id, client_id, product_id, quantity, total, order_ts,
       CASE WHEN order_ts IS NULL THEN 'bad_timestamp'
            WHEN client_id IS NULL THEN 'missing_client'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN total IS NULL THEN 'missing_total' END AS problem
FROM o
