-- Cohort retention by month of first order.
WITH a AS (
  SELECT DISTINCT client_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END) AS DATE) AS month
  FROM client_orders WHERE client_id IS NOT NULL
),
c AS (SELECT client_id, month, MIN(month) OVER (PARTITION BY client_id) AS cohort FROM a WHERE month IS NOT NULL),
off AS (SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS "offset", client_id FROM c)
SELECT cohort, "offset", COUNT(*) AS active_clients,
       (SELECT COUNT(*) FROM off o2 WHERE o2.cohort = off.cohort AND o2."offset" = 0) AS cohort_size
FROM off GROUP BY cohort, "offset"
