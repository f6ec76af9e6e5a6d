-- Three highest-spending registered clients per normalized country.
WITH c AS (
  SELECT DISTINCT id, lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country FROM client_registry
),
spend AS (SELECT client_id, SUM(total) AS spend FROM client_orders WHERE client_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT c.country, s.client_id, s.spend,
         CAST(row_number() OVER (PARTITION BY c.country ORDER BY s.spend DESC NULLS LAST, s.client_id) AS INTEGER) AS rank
  FROM spend s JOIN c ON c.id = s.client_id WHERE c.country IS NOT NULL
)
SELECT country, rank, client_id, spend FROM r WHERE rank <= 3
