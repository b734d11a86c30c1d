SELECT app_id, label_id, CAST(count(*) AS BIGINT) AS n FROM app_label_pairs GROUP BY app_id, label_id
