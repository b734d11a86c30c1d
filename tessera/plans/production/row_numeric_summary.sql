WITH names AS (
  SELECT json_keys(to_json(t)) AS w FROM (SELECT * EXCLUDE (Id, Response) FROM numeric_train LIMIT 1) t
), codes AS (
  SELECT list_transform(w, lambda n: list_position(list_sort(list_append(w, 'NaN')), n) - 1) AS c, len(w) AS nan_code
  FROM names
), pooled AS (
  SELECT Id, 'train' AS split, list_value(*COLUMNS(* EXCLUDE (Id, Response))) AS v FROM numeric_train
  UNION ALL
  SELECT Id, 'test' AS split, list_value(*COLUMNS(* EXCLUDE (Id))) AS v FROM numeric_test
), s AS (
  SELECT Id, split, v, list_filter(v, lambda x: x IS NOT NULL) AS p FROM pooled
)
SELECT Id, split,
       CASE WHEN len(p) > 0 THEN list_sum(p) / len(p) END AS num_mean,
       CASE WHEN len(p) > 0 THEN list_sum(p) END AS num_sum,
       list_max(p) AS num_max,
       list_min(p) AS num_min,
       CASE WHEN list_max(p) <> 0 THEN list_min(p) / list_max(p) END AS num_max_min_ratio,
       CAST(len(v) - len(p) AS INTEGER) AS num_nan_col_count,
       CAST(len(p) AS INTEGER) AS num_reg_col_count,
       CAST(CASE WHEN len(p) > 0 THEN c[list_position(v, list_max(p))] ELSE nan_code END AS INTEGER) AS num_idxmax,
       CAST(CASE WHEN len(p) > 0 THEN c[list_position(v, list_min(p))] ELSE nan_code END AS INTEGER) AS num_idxmin
FROM s, codes
