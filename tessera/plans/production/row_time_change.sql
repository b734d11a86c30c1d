WITH names AS (
  SELECT json_keys(to_json(t)) AS w FROM (SELECT * EXCLUDE (Id) FROM date_train LIMIT 1) t
), codes AS (
  SELECT list_transform(w, lambda n: list_position(list_sort(list_append(w, 'NaN')), n) - 1) AS c, len(w) AS nan_code
  FROM names
), pooled AS (
  SELECT Id, 'train' AS split, list_value(*COLUMNS(* EXCLUDE (Id))) AS v FROM date_train
  UNION ALL
  SELECT Id, 'test' AS split, list_value(*COLUMNS(* EXCLUDE (Id))) AS v FROM date_test
), ch AS (
  SELECT Id, split, v, v[1] AS s,
         list_filter(range(1, len(v) + 1), lambda i: v[i] IS NOT NULL AND (v[1] IS NULL OR v[i] <> v[1])) AS idx
  FROM pooled
), fl AS (
  SELECT Id, split, s, idx[1] AS fi, idx[len(idx)] AS li, v[idx[1]] AS f, v[idx[len(idx)]] AS l FROM ch
)
SELECT Id, split,
       CAST(CASE WHEN fi IS NULL THEN nan_code ELSE c[fi] END AS INTEGER) AS time_diff_start_col,
       CAST(CASE WHEN li IS NULL THEN nan_code ELSE c[li] END AS INTEGER) AS time_diff_end_col,
       l - f AS time_diff_value,
       CASE WHEN f <> 0 THEN l / f END AS time_ratio_value,
       f AS first_time_value,
       l AS last_time_value,
       s AS first_date_value
FROM fl, codes
