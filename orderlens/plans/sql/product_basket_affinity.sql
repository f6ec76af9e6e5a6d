-- Baskets (what a client bought on a day) that hold both products.
WITH t AS (SELECT client_id, CAST(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS DATE) AS day, product_id FROM client_orders),
b AS (SELECT DISTINCT * FROM t WHERE client_id IS NOT NULL AND day IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
FROM b x JOIN b y ON x.client_id = y.client_id AND x.day = y.day AND x.product_id < y.product_id GROUP BY 1, 2
