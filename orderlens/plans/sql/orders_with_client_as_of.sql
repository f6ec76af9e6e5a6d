-- Each order with the record that had the highest ingest_seq among those its client had by then.
WITH o AS MATERIALIZED (
  SELECT *, row_number() OVER () AS n, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(timestamp AS TIMESTAMP) END AS placed FROM client_orders
),
v AS (
  SELECT id, ingest_seq, gender, country, CASE WHEN regexp_full_match(received_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(received_at AS TIMESTAMP) END AS placed FROM client_registry_log
),
found AS (
  SELECT o.n, max(v.ingest_seq) AS ingest_seq FROM o JOIN v ON v.id = o.client_id AND v.placed <= o.placed GROUP BY o.n
)
SELECT o.id, o.client_id, o.product_id, o.quantity, o.total, o.timestamp,
       v.ingest_seq, v.gender AS client_gender, v.country AS client_country
FROM o LEFT JOIN found USING (n) LEFT JOIN v ON v.ingest_seq = found.ingest_seq
