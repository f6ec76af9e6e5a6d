-- Lifetime orders, units, spend and first and last order time per client.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders)
SELECT client_id, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units, SUM(total) AS spend,
       MIN(ts) AS first_order, MAX(ts) AS last_order
FROM o WHERE client_id IS NOT NULL GROUP BY client_id
