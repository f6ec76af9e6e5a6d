-- Ten products with most units per weekday name.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders),
agg AS (
  SELECT dayname(ts) AS weekday, product_id, CAST(SUM(quantity) AS BIGINT) AS total_items
  FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY weekday ORDER BY total_items DESC NULLS LAST, product_id) AS rn
  FROM agg
)
SELECT product_id, weekday, total_items FROM ranked WHERE rn <= 10
