-- Raw orders counted by their first validation problem.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS order_ts FROM client_orders),
p AS (
  SELECT id, CASE WHEN order_ts IS NULL THEN 'bad_timestamp'
                  WHEN client_id IS NULL THEN 'missing_client'
                  WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                  WHEN total IS NULL THEN 'missing_total' ELSE 'ok' END AS problem
  FROM o
)
SELECT problem, COUNT(*) AS rows, COUNT(DISTINCT id) AS distinct_ids FROM p GROUP BY problem
