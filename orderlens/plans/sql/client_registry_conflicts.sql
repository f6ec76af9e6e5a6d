-- Client ids with at least two distinct registry rows.
WITH v AS (
  SELECT id, name, gender, country, registration_date, COUNT(*) AS copies
  FROM client_registry GROUP BY ALL
)
SELECT id, CAST(SUM(copies) AS BIGINT) AS records, COUNT(*) AS versions,
       list_sort(list_distinct(list(country))) AS countries
FROM v GROUP BY id HAVING COUNT(*) >= 2
