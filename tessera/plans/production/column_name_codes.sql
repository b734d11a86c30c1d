WITH fams AS (
  SELECT 'numeric' AS family,
         (SELECT json_keys(to_json(t)) FROM (SELECT * EXCLUDE (Id, Response) FROM numeric_train LIMIT 1) t) AS names
  UNION ALL
  SELECT 'date', (SELECT json_keys(to_json(t)) FROM (SELECT * EXCLUDE (Id) FROM date_train LIMIT 1) t)
  UNION ALL
  SELECT 'categorical', (SELECT json_keys(to_json(t)) FROM (SELECT * EXCLUDE (Id) FROM categorical_train LIMIT 1) t)
), sorted AS (
  SELECT family, list_sort(list_append(names, 'NaN')) AS l FROM fams
)
SELECT family, unnest(l) AS column_name, CAST(unnest(generate_series(0, len(l) - 1)) AS INTEGER) AS code
FROM sorted
