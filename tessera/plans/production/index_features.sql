WITH pooled AS (
  SELECT Id, 'train' AS split, list_value(*COLUMNS(* EXCLUDE (Id))) AS v FROM date_train
  UNION ALL
  SELECT Id, 'test' AS split, list_value(*COLUMNS(* EXCLUDE (Id))) AS v FROM date_test
), ch AS (
  SELECT Id, split, v, v[1] AS s,
         list_filter(range(1, len(v) + 1), lambda i: v[i] IS NOT NULL AND (v[1] IS NULL OR v[i] <> v[1])) AS idx
  FROM pooled
), tc AS (
  SELECT Id, split, s, v[idx[1]] AS f, v[idx[len(idx)]] AS l,
         CASE WHEN v[idx[1]] <> 0 THEN v[idx[len(idx)]] / v[idx[1]] END AS r
  FROM ch
), cells AS (
  SELECT Id, 'f' AS feat, f AS x FROM tc WHERE f IS NOT NULL
  UNION ALL SELECT Id, 'l', l FROM tc WHERE l IS NOT NULL
  UNION ALL SELECT Id, 'r', r FROM tc WHERE r IS NOT NULL
  UNION ALL SELECT Id, 's', s FROM tc WHERE s IS NOT NULL
), numbered AS (
  SELECT Id, feat, row_number() OVER (PARTITION BY feat ORDER BY Id) AS j,
         row_number() OVER (PARTITION BY feat ORDER BY x, Id) AS k
  FROM cells
), perm AS (
  SELECT a.Id, a.feat, b.j AS pos FROM numbered a JOIN numbered b ON a.feat = b.feat AND a.j = b.k
), wide AS (
  SELECT tc.Id, tc.split, tc.s,
         CAST(coalesce(max(CASE WHEN feat = 'f' THEN pos END), 0) AS BIGINT) AS fi,
         CAST(coalesce(max(CASE WHEN feat = 'l' THEN pos END), 0) AS BIGINT) AS li,
         CAST(coalesce(max(CASE WHEN feat = 'r' THEN pos END), 0) AS BIGINT) AS ri,
         CAST(coalesce(max(CASE WHEN feat = 's' THEN pos END), 0) AS BIGINT) AS si
  FROM tc LEFT JOIN perm ON tc.Id = perm.Id
  GROUP BY tc.Id, tc.split, tc.s
)
SELECT Id, split,
       fi AS first_time_index,
       li AS last_time_index,
       CASE WHEN li <> 0 THEN fi / li END AS index_ratio,
       Id AS index,
       s - lag(s) OVER (ORDER BY Id) AS start_time_diff,
       si AS start_time_index,
       CASE WHEN Id <> 0 THEN fi / Id END AS start_time_index_ratio_1,
       CASE WHEN Id <> 0 THEN li / Id END AS start_time_index_ratio_2,
       ri AS time_ratio_value_index,
       fi AS first_time_value_index,
       si AS first_date_value_index,
       CASE WHEN Id <> 0 THEN fi / Id END AS first_date_value_index_ratio_1,
       CASE WHEN Id <> 0 THEN li / Id END AS first_date_value_index_ratio_2
FROM wide
