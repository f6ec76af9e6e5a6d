-- A lot is sold out at the first time when all sales cover it and the product's earlier lots.
WITH s AS (
  SELECT id, product_id, quantity, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS placed FROM stock_orders WHERE quantity > 0 AND product_id IS NOT NULL
),
lots AS (
  SELECT id, min(product_id) AS product_id, CAST(sum(quantity) AS BIGINT) AS quantity, min(placed) AS placed FROM s WHERE placed IS NOT NULL GROUP BY id
),
needs AS (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY placed, id) AS needed FROM lots),
c AS (
  SELECT product_id, quantity, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS placed FROM client_orders WHERE quantity > 0
),
sold AS (
  SELECT product_id, placed, sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY placed) AS total FROM c WHERE placed IS NOT NULL GROUP BY product_id, placed
),
covered AS (
  SELECT n.id, min(sold.placed) AS placed FROM needs n JOIN sold ON sold.product_id = n.product_id AND sold.total >= n.needed GROUP BY n.id
)
SELECT n.id AS stock_id, n.product_id, n.quantity, n.placed AS stocked_at,
       CASE WHEN covered.placed IS NOT NULL THEN greatest(covered.placed, n.placed) END AS sold_out_at
FROM needs n LEFT JOIN covered USING (id)
