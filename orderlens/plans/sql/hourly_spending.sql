-- Mean (half-even to cents), minimum and maximum order total per two-digit hour.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts FROM client_orders)
SELECT strftime(ts, '%H') AS hour,
       CAST(round_even(CAST(AVG(CAST(total AS DECIMAL(38, 10))) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS average_spending,
       MIN(total) AS min_spending,
       MAX(total) AS max_spending
FROM o GROUP BY 1
