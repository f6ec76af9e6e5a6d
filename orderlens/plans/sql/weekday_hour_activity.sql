-- Order rows, units and spend per weekday and hour.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders)
SELECT dayname(ts) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS order_rows,
       CAST(SUM(quantity) AS BIGINT) AS units, SUM(total) AS spend
FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
