WITH pooled AS (
  SELECT Id, 'train' AS split, L0_S0_D1 AS c FROM date_train
  UNION ALL
  SELECT Id, 'test' AS split, L0_S0_D1 AS c FROM date_test
)
SELECT Id, split, c - lag(c) OVER (ORDER BY Id) AS start_time_diff FROM pooled
