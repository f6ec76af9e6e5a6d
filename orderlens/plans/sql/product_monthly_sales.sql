-- Units, order rows and revenue per product and calendar month.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders)
SELECT product_id, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS order_rows, SUM(total) AS revenue
FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
