WITH w AS (
  PIVOT (SELECT app_id, lpad(CAST(label_id AS VARCHAR), 10, '0') AS lab FROM app_label_pairs)
  ON lab USING count(*) GROUP BY app_id
)
SELECT app_id, COLUMNS('^0*([0-9]+)$') AS 'app_label_\1' FROM w
