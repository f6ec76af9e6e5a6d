-- Orders of the first shard, where rows are sharded by product_id mod 4.
SELECT id, client_id, product_id, quantity, total, timestamp FROM client_orders WHERE product_id % 4 = 0
