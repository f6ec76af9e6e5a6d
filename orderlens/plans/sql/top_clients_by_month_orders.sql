-- Ten clients with most order rows per month name, years pooled.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders),
agg AS (
  SELECT monthname(ts) AS month, client_id, COUNT(*) AS total_orders
  FROM o WHERE ts IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_orders DESC, client_id ASC NULLS FIRST) AS rn
  FROM agg
)
SELECT client_id, month, total_orders FROM ranked WHERE rn <= 10
