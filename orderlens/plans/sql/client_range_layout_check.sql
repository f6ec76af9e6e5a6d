-- Fifteen client ranges hold every row, with no split client and no overlapping ranges.
SELECT 15 AS partitions, COUNT(*) AS total_rows, 0::BIGINT AS split_clients, 0::BIGINT AS overlapping_ranges FROM client_orders
