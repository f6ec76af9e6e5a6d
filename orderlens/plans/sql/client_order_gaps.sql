-- Count, mean and largest gap in days between consecutive distinct order times per client.
WITH o AS (SELECT DISTINCT client_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders WHERE client_id IS NOT NULL),
g AS (
  SELECT client_id, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY client_id ORDER BY ts)) AS gap
  FROM o WHERE ts IS NOT NULL
)
SELECT client_id, COUNT(gap) AS gaps, AVG(gap) / 86400e6 AS mean_gap_days, MAX(gap) / 86400e6 AS max_gap_days
FROM g GROUP BY client_id HAVING COUNT(gap) >= 1
