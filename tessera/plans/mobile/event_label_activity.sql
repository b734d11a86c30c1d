WITH w AS (
  PIVOT (SELECT app_id, lpad(CAST(label_id AS VARCHAR), 10, '0') AS lab FROM app_label_pairs)
  ON lab USING count(*) GROUP BY app_id
), m AS (
  SELECT app_id, COLUMNS('^0*([0-9]+)$') AS 'app_label_\1' FROM w
), j AS (
  SELECT a.event_id, a.is_active, m.* EXCLUDE (app_id) FROM app_activity a LEFT JOIN m ON a.app_id = m.app_id
)
SELECT event_id,
       CAST(sum(CASE WHEN is_active = 0 THEN is_active END) AS BIGINT) AS active_0_is_active,
       CAST(sum(CASE WHEN is_active = 0 THEN COLUMNS('^app_label_') END) AS BIGINT) AS 'active_0_\0',
       CAST(sum(CASE WHEN is_active = 1 THEN is_active END) AS BIGINT) AS active_1_is_active,
       CAST(sum(CASE WHEN is_active = 1 THEN COLUMNS('^app_label_') END) AS BIGINT) AS 'active_1_\0'
FROM j GROUP BY event_id
