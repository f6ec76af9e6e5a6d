-- Per product: buyers, buyers with two distinct order times at most 30 days apart, and the rate.
WITH t AS (
  SELECT DISTINCT product_id, client_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders WHERE client_id IS NOT NULL
),
g AS (
  SELECT product_id, client_id,
         epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY product_id, client_id ORDER BY ts)) AS gap
  FROM t WHERE ts IS NOT NULL
),
b AS (SELECT product_id, client_id, bool_or(gap <= 30 * 86400000000::BIGINT) AS rep FROM g GROUP BY 1, 2)
SELECT product_id, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE rep) AS repeat_buyers,
       (COUNT(*) FILTER (WHERE rep))::DOUBLE / COUNT(*) AS repeat_rate
FROM b GROUP BY product_id
