-- Least-squares line of monthly units per product, zero months filled between first and last.
WITH m AS (
  SELECT product_id, (year(ts) - 2017) * 12 + month(ts) - 1 AS t, COALESCE(SUM(quantity), 0)::DOUBLE AS y
  FROM (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders) WHERE ts IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT product_id, MIN(t) AS a, MAX(t) AS b FROM m GROUP BY 1),
filled AS (
  SELECT s.product_id, g.t, COALESCE(m.y, 0) AS y
  FROM span s, LATERAL (SELECT unnest(range(s.a, s.b + 1)) AS t) g
  LEFT JOIN m ON m.product_id = s.product_id AND m.t = g.t
)
SELECT product_id, CAST(COUNT(*) AS INTEGER) AS months,
       CASE WHEN COUNT(*) > 1 THEN regr_slope(y, t) END AS slope,
       CASE WHEN COUNT(*) > 1 THEN regr_intercept(y, t) ELSE SUM(y) END AS intercept
FROM filled GROUP BY product_id
