-- Gaps, distinct values and the most frequent value's rows of every feed column.
WITH cells AS (
  SELECT 'client_orders' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (total + 0.0 AS total) FROM client_orders)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL
  SELECT 'stock_orders' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * FROM stock_orders)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL
  SELECT 'client_registry' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * FROM client_registry)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL
  SELECT 'client_registry_log' AS table_name, column_name, value FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * FROM client_registry_log)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), n AS (SELECT table_name, column_name, value, COUNT(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, SUM(n)::BIGINT AS rows, coalesce(SUM(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
       CASE WHEN column_name NOT IN ('client_id', 'product_id', 'quantity', 'total', 'ingest_seq')
                 AND (column_name <> 'id' OR table_name IN ('client_orders', 'stock_orders'))
            THEN coalesce(SUM(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT END AS blanks,
       COUNT(value) AS distinct_values, coalesce(MAX(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM n GROUP BY 1, 2
