-- Per product: distinct buyers, buyers in two or more calendar months, and their share.
WITH t AS (
  SELECT DISTINCT product_id, client_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END) AS DATE) AS month
  FROM client_orders WHERE client_id IS NOT NULL
),
b AS (SELECT product_id, client_id, COUNT(*) AS months FROM t WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT product_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE months >= 2) AS repeat_buyers,
       (COUNT(*) FILTER (WHERE months >= 2))::DOUBLE / COUNT(*) AS repeat_rate
FROM b GROUP BY product_id
