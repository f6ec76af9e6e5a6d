-- Rows per ranking and label, as written by the calendar rankings job.
WITH
r_top_products_by_weekday_items AS (WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders),
agg AS (
  SELECT dayname(ts) AS weekday, product_id, CAST(SUM(quantity) AS BIGINT) AS total_items
  FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY weekday ORDER BY total_items DESC NULLS LAST, product_id) AS rn
  FROM agg
)
SELECT product_id, weekday, total_items FROM ranked WHERE rn <= 10),
r_top_products_by_weekday_orders AS (WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders),
agg AS (
  SELECT dayname(ts) AS weekday, product_id, COUNT(*) AS total_orders
  FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY weekday ORDER BY total_orders DESC, product_id) AS rn
  FROM agg
)
SELECT product_id, weekday, total_orders FROM ranked WHERE rn <= 10),
r_top_clients_by_month_orders AS (WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders),
agg AS (
  SELECT monthname(ts) AS month, client_id, COUNT(*) AS total_orders
  FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_orders DESC, client_id ASC NULLS FIRST) AS rn
  FROM agg
)
SELECT client_id, month, total_orders FROM ranked WHERE rn <= 10),
r_top_clients_by_month_spent AS (WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders),
agg AS (
  SELECT monthname(ts) AS month, client_id, SUM(total) AS total_spent
  FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_spent DESC NULLS LAST, client_id ASC NULLS FIRST) AS rn
  FROM agg
)
SELECT client_id, month, total_spent FROM ranked WHERE rn <= 10)
SELECT 'top_products_by_weekday_items' AS ranking, weekday AS label, COUNT(*) AS rows FROM r_top_products_by_weekday_items GROUP BY 2
UNION ALL SELECT 'top_products_by_weekday_orders', weekday, COUNT(*) FROM r_top_products_by_weekday_orders GROUP BY 2
UNION ALL SELECT 'top_clients_by_month_orders', month, COUNT(*) FROM r_top_clients_by_month_orders GROUP BY 2
UNION ALL SELECT 'top_clients_by_month_spent', month, COUNT(*) FROM r_top_clients_by_month_spent GROUP BY 2
