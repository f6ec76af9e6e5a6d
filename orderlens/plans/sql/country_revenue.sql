-- Order rows, distinct clients and revenue per normalized client country.
WITH c AS (
  SELECT DISTINCT id, lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country FROM client_registry
)
SELECT c.country, COUNT(*) AS order_rows, COUNT(DISTINCT o.client_id) AS clients, SUM(o.total) AS revenue
FROM client_orders o JOIN c ON c.id = o.client_id
GROUP BY c.country
