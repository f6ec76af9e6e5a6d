-- Distinct rows of each feed, split into usable ones by month and rejected ones.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS placed FROM (SELECT DISTINCT * FROM client_orders)),
s AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS placed FROM (SELECT DISTINCT * FROM stock_orders)),
judged AS (
  SELECT 'orders' AS feed, coalesce(placed IS NOT NULL AND client_id IS NOT NULL AND total IS NOT NULL AND quantity > 0, false) AS usable, placed, quantity FROM o
  UNION ALL
  SELECT 'stock', coalesce(placed IS NOT NULL AND product_id IS NOT NULL AND quantity > 0, false), placed, quantity FROM s
)
SELECT CASE WHEN usable THEN feed ELSE feed || '_rejected' END AS table_name,
       CASE WHEN usable THEN CAST(date_trunc('month', placed) AS DATE) END AS month,
       count(*) AS rows, CAST(CASE WHEN bool_and(usable) THEN sum(quantity) END AS BIGINT) AS units
FROM judged GROUP BY 1, 2
UNION ALL
SELECT 'clients', NULL, count(DISTINCT id), NULL FROM client_registry_log
