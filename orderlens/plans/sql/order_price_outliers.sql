WITH priced AS (
    SELECT id, client_id, product_id, quantity, total, total / quantity AS unit_price
    FROM client_orders
    WHERE quantity > 0 AND total IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY unit_price) AS place,
        count(*) OVER (PARTITION BY product_id) AS n
    FROM priced
), usual AS (
    SELECT product_id, unit_price AS usual_price FROM ranked WHERE place = (n + 1) // 2
)
SELECT id, client_id, product_id, quantity, total, unit_price, usual_price
FROM priced JOIN usual USING (product_id)
WHERE unit_price > 10 * usual_price OR unit_price * 10 < usual_price
