WITH pooled AS (
  SELECT Id, 'train' AS split, L0_S0_D1 AS c FROM date_train
  UNION ALL
  SELECT Id, 'test' AS split, L0_S0_D1 AS c FROM date_test
), p AS (
  SELECT Id, row_number() OVER (ORDER BY Id) AS j, row_number() OVER (ORDER BY c, Id) AS k
  FROM pooled WHERE c IS NOT NULL
), perm AS (
  SELECT a.Id, b.j AS pos FROM p a JOIN p b ON a.j = b.k
)
SELECT pooled.Id, split, CAST(coalesce(perm.pos, 0) AS BIGINT) AS start_time_sort_position
FROM pooled LEFT JOIN perm ON pooled.Id = perm.Id
