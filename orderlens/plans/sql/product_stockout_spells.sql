-- Periods with a negative balance of units bought less units sold.
WITH moves AS (
  SELECT product_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS placed, quantity AS change FROM stock_orders
  UNION ALL
  SELECT product_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END, -quantity FROM client_orders
),
changes AS (
  SELECT product_id, placed, CAST(sum(change) AS BIGINT) AS change FROM moves
  WHERE placed IS NOT NULL AND product_id IS NOT NULL AND change IS NOT NULL GROUP BY 1, 2
),
balances AS (
  SELECT *, CAST(sum(change) OVER (PARTITION BY product_id ORDER BY placed) AS BIGINT) AS balance FROM changes
),
numbered AS (
  SELECT *, sum(CAST(balance < 0 AND balance - change >= 0 AS INT)) OVER (PARTITION BY product_id ORDER BY placed) AS spell
  FROM balances
)
SELECT product_id, min(placed) FILTER (balance < 0) AS started_at, min(placed) FILTER (balance >= 0) AS ended_at,
       min(balance) FILTER (balance < 0) AS lowest_balance
FROM numbered WHERE spell > 0 GROUP BY product_id, spell
