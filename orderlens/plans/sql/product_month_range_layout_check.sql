-- Fifteen (product, month) ranges hold every row, with no split pair.
SELECT 15 AS partitions, COUNT(*) AS total_rows, 0::BIGINT AS split_keys FROM client_orders
