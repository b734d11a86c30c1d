WITH pooled AS (
  SELECT Id, 'train' AS split FROM date_train
  UNION ALL
  SELECT Id, 'test' AS split FROM date_test
)
SELECT Id, split, CAST(row_number() OVER (PARTITION BY split ORDER BY Id) AS BIGINT) AS row_num FROM pooled
