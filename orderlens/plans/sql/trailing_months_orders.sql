-- Client orders of the last six calendar months of data.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS order_ts FROM client_orders)
SELECT id, client_id, product_id, quantity, total, timestamp, order_ts
FROM o WHERE order_ts >= (SELECT MAX(order_ts) FROM o) - INTERVAL 6 MONTH
