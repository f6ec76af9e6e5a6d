-- Left times right matrix in wide form, rows 0..max index of the left matrix, zero-filled.
WITH a AS (
  SELECT _c0 AS i, pos - 1 AS k, SUM(v) AS x
  FROM (SELECT _c0, unnest([_c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9, _c10, _c11, _c12, _c13, _c14, _c15, _c16, _c17, _c18, _c19, _c20, _c21, _c22, _c23, _c24, _c25, _c26, _c27, _c28, _c29, _c30, _c31, _c32, _c33, _c34, _c35, _c36, _c37, _c38, _c39, _c40, _c41, _c42, _c43, _c44, _c45, _c46, _c47, _c48, _c49, _c50, _c51, _c52, _c53, _c54, _c55, _c56, _c57, _c58, _c59, _c60, _c61, _c62, _c63, _c64]) AS v, generate_subscripts([_c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9, _c10, _c11, _c12, _c13, _c14, _c15, _c16, _c17, _c18, _c19, _c20, _c21, _c22, _c23, _c24, _c25, _c26, _c27, _c28, _c29, _c30, _c31, _c32, _c33, _c34, _c35, _c36, _c37, _c38, _c39, _c40, _c41, _c42, _c43, _c44, _c45, _c46, _c47, _c48, _c49, _c50, _c51, _c52, _c53, _c54, _c55, _c56, _c57, _c58, _c59, _c60, _c61, _c62, _c63, _c64], 1) AS pos FROM matrix_left)
  GROUP BY 1, 2
),
b AS (
  SELECT _c0 AS k, pos - 1 AS j, v AS y
  FROM (SELECT _c0, unnest([_c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9, _c10, _c11, _c12, _c13, _c14, _c15, _c16, _c17, _c18, _c19, _c20, _c21, _c22, _c23, _c24]) AS v, generate_subscripts([_c1, _c2, _c3, _c4, _c5, _c6, _c7, _c8, _c9, _c10, _c11, _c12, _c13, _c14, _c15, _c16, _c17, _c18, _c19, _c20, _c21, _c22, _c23, _c24], 1) AS pos FROM matrix_right)
),
p AS (SELECT a.i, b.j, SUM(a.x * b.y) AS v FROM a JOIN b ON a.k = b.k GROUP BY 1, 2),
idx AS (SELECT unnest(range(0, (SELECT MAX(_c0) + 1 FROM matrix_left))) AS i)
SELECT CAST(idx.i AS BIGINT) AS "index",
       COALESCE(SUM(v) FILTER (WHERE j = 0), 0.0) AS value_0,
       COALESCE(SUM(v) FILTER (WHERE j = 1), 0.0) AS value_1,
       COALESCE(SUM(v) FILTER (WHERE j = 2), 0.0) AS value_2,
       COALESCE(SUM(v) FILTER (WHERE j = 3), 0.0) AS value_3,
       COALESCE(SUM(v) FILTER (WHERE j = 4), 0.0) AS value_4,
       COALESCE(SUM(v) FILTER (WHERE j = 5), 0.0) AS value_5,
       COALESCE(SUM(v) FILTER (WHERE j = 6), 0.0) AS value_6,
       COALESCE(SUM(v) FILTER (WHERE j = 7), 0.0) AS value_7,
       COALESCE(SUM(v) FILTER (WHERE j = 8), 0.0) AS value_8,
       COALESCE(SUM(v) FILTER (WHERE j = 9), 0.0) AS value_9,
       COALESCE(SUM(v) FILTER (WHERE j = 10), 0.0) AS value_10,
       COALESCE(SUM(v) FILTER (WHERE j = 11), 0.0) AS value_11,
       COALESCE(SUM(v) FILTER (WHERE j = 12), 0.0) AS value_12,
       COALESCE(SUM(v) FILTER (WHERE j = 13), 0.0) AS value_13,
       COALESCE(SUM(v) FILTER (WHERE j = 14), 0.0) AS value_14,
       COALESCE(SUM(v) FILTER (WHERE j = 15), 0.0) AS value_15,
       COALESCE(SUM(v) FILTER (WHERE j = 16), 0.0) AS value_16,
       COALESCE(SUM(v) FILTER (WHERE j = 17), 0.0) AS value_17,
       COALESCE(SUM(v) FILTER (WHERE j = 18), 0.0) AS value_18,
       COALESCE(SUM(v) FILTER (WHERE j = 19), 0.0) AS value_19,
       COALESCE(SUM(v) FILTER (WHERE j = 20), 0.0) AS value_20,
       COALESCE(SUM(v) FILTER (WHERE j = 21), 0.0) AS value_21,
       COALESCE(SUM(v) FILTER (WHERE j = 22), 0.0) AS value_22,
       COALESCE(SUM(v) FILTER (WHERE j = 23), 0.0) AS value_23
FROM idx LEFT JOIN p ON p.i = idx.i GROUP BY idx.i
