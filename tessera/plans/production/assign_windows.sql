WITH x AS (
  SELECT L0_S0_D1 AS v FROM date_train
  WHERE L0_S0_D1 IS NOT NULL AND Id IN (SELECT Id FROM numeric_train)
), s AS (
  SELECT v, row_number() OVER (ORDER BY v) AS r FROM x
), n AS (
  SELECT count(*) AS n FROM x
), raw AS (
  SELECT i, (i * (5 * n + 1) + 30) // 75 AS lo, (i * (5 * n + 1) + 30) % 75 AS rem, n
  FROM range(1, 15) t(i), n
), pos AS (
  SELECT i,
         CASE WHEN lo < 1 THEN 1 WHEN lo >= n THEN n ELSE lo END AS lo,
         CASE WHEN lo < 1 OR lo >= n THEN 0 ELSE rem END AS rem
  FROM raw
), inner_edges AS (
  SELECT i AS edge_num,
         a.v + (CAST(rem AS DOUBLE) / 75.0) * (coalesce(b.v, a.v) - a.v) AS edge
  FROM pos JOIN s a ON a.r = pos.lo LEFT JOIN s b ON b.r = pos.lo + 1
), edges AS (
  SELECT CAST(edge_num AS INTEGER) AS edge_num, CAST(edge AS DOUBLE) AS edge FROM (
  SELECT 0 AS edge_num, min(v) AS edge FROM x
  UNION ALL SELECT edge_num, edge FROM inner_edges
  UNION ALL SELECT 15, max(v) FROM x
)
), parts AS (
  SELECT Id, 'train' AS split, L0_S0_D1 AS c FROM date_train
  UNION ALL
  SELECT Id, 'test' AS split, L0_S0_D1 AS c FROM date_test
), bounds AS (
  SELECT min(edge) AS e0, max(edge) AS eb FROM edges
)
SELECT Id, split,
       CAST(CASE WHEN c > e0 AND c <= eb THEN (SELECT count(*) FROM edges WHERE edge < c) - 1 END AS INTEGER)
         AS time_window_num
FROM parts, bounds
