-- Rows per weekday folder; invalid times under a null label.
SELECT dayname(CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END) AS weekday, COUNT(*) AS rows FROM client_orders GROUP BY 1
