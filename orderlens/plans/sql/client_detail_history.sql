-- Versions of client details, with the span each applied and unchanged re-sends merged.
WITH marked AS (
  SELECT *, row_number() OVER w = 1 OR (name, gender, country, registration_date) IS DISTINCT FROM
         (lag(name) OVER w, lag(gender) OVER w, lag(country) OVER w, lag(registration_date) OVER w) AS starts
  FROM client_registry_log WINDOW w AS (PARTITION BY id ORDER BY ingest_seq)
), numbered AS (SELECT *, SUM(starts::INT) OVER (PARTITION BY id ORDER BY ingest_seq) AS version FROM marked),
sizes AS (SELECT id, version, COUNT(*) AS records FROM numbered GROUP BY 1, 2)
SELECT n.id, ingest_seq AS first_seq, lead(ingest_seq) OVER w AS next_seq, received_at, lead(received_at) OVER w AS replaced_at,
       name, gender, country, registration_date, records
FROM numbered n JOIN sizes s ON n.id = s.id AND n.version = s.version WHERE starts WINDOW w AS (PARTITION BY n.id ORDER BY ingest_seq)
