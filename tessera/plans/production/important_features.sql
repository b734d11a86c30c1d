WITH names AS (
  SELECT unnest(json_keys(to_json(t))) AS n FROM (SELECT * FROM numeric_train LIMIT 1) t
  UNION
  SELECT unnest(json_keys(to_json(t))) FROM (SELECT * FROM date_train LIMIT 1) t
  UNION
  SELECT unnest(json_keys(to_json(t))) FROM (SELECT * FROM categorical_train LIMIT 1) t
)
SELECT DISTINCT feature, feature IN (SELECT n FROM names) AS in_tables
FROM feature_scores WHERE fscore > 10
