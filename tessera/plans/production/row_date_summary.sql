WITH names AS (
  SELECT json_keys(to_json(t)) AS w FROM (SELECT * EXCLUDE (Id) FROM date_train LIMIT 1) t
), codes AS (
  SELECT list_transform(w, lambda n: list_position(list_sort(list_append(w, 'NaN')), n) - 1) AS c, len(w) AS nan_code
  FROM names
), pooled AS (
  SELECT Id, 'train' AS split, L0_S0_D1 AS start_time, list_value(*COLUMNS(* EXCLUDE (Id))) AS v FROM date_train
  UNION ALL
  SELECT Id, 'test' AS split, L0_S0_D1 AS start_time, list_value(*COLUMNS(* EXCLUDE (Id))) AS v FROM date_test
), s AS (
  SELECT Id, split, start_time, v, list_filter(v, lambda x: x IS NOT NULL) AS p FROM pooled
)
SELECT Id, split, start_time,
       CASE WHEN len(p) > 0 THEN list_sum(p) END AS time_sum,
       CASE WHEN len(p) > 0 THEN list_sum(p) / len(p) END AS time_mean,
       CAST(len(v) - len(p) AS INTEGER) AS dat_nan_count,
       list_max(p) AS max_time,
       list_min(p) AS min_time,
       list_max(p) - list_min(p) AS dat_max_min_diff,
       CASE WHEN list_max(p) <> 0 THEN list_min(p) / list_max(p) END AS dat_max_min_ratio,
       CAST(CASE WHEN len(p) > 0 THEN c[list_position(v, list_max(p))] ELSE nan_code END AS INTEGER) AS dat_idxmax,
       CAST(CASE WHEN len(p) > 0 THEN c[list_position(v, list_min(p))] ELSE nan_code END AS INTEGER) AS dat_idxmin
FROM s, codes
