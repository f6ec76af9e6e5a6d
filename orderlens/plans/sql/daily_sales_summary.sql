-- Order rows, distinct clients, units and revenue per calendar day.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders)
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS order_rows, COUNT(DISTINCT client_id) AS clients,
       CAST(SUM(quantity) AS BIGINT) AS units, SUM(total) AS revenue
FROM o WHERE ts IS NOT NULL GROUP BY 1
