SELECT id, name, gender, country, registration_date, ingest_seq, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_seq DESC) AS version FROM client_registry_log)
WHERE version = 1
