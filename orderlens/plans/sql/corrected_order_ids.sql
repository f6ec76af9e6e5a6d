-- Order ids that arrive with at least two different contents.
WITH v AS (
  SELECT id, client_id, product_id, quantity, total, timestamp, COUNT(*) AS copies
  FROM client_orders GROUP BY ALL
)
SELECT id, CAST(SUM(copies) AS BIGINT) AS copies, COUNT(*) AS variants, MIN(total) AS min_total, MAX(total) AS max_total
FROM v GROUP BY id HAVING COUNT(*) >= 2
