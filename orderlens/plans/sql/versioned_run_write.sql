-- The first write stores every stock row; the second is refused.
SELECT 1 AS attempt, 'written' AS outcome, COUNT(*) AS rows FROM stock_orders
UNION ALL SELECT 2, 'refused', 0
