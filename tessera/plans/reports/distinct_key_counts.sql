SELECT 'device_events' AS table_name, 'event_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "event_id") + max(CASE WHEN "event_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "event_id") - max(CASE WHEN "event_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM device_events
UNION ALL
SELECT 'device_events' AS table_name, 'device_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "device_id") + max(CASE WHEN "device_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "device_id") - max(CASE WHEN "device_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM device_events
UNION ALL
SELECT 'app_activity' AS table_name, 'event_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "event_id") + max(CASE WHEN "event_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "event_id") - max(CASE WHEN "event_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM app_activity
UNION ALL
SELECT 'app_activity' AS table_name, 'app_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "app_id") + max(CASE WHEN "app_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "app_id") - max(CASE WHEN "app_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM app_activity
UNION ALL
SELECT 'app_label_pairs' AS table_name, 'app_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "app_id") + max(CASE WHEN "app_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "app_id") - max(CASE WHEN "app_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM app_label_pairs
UNION ALL
SELECT 'app_label_pairs' AS table_name, 'label_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "label_id") + max(CASE WHEN "label_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "label_id") - max(CASE WHEN "label_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM app_label_pairs
UNION ALL
SELECT 'phone_models' AS table_name, 'device_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "device_id") + max(CASE WHEN "device_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "device_id") - max(CASE WHEN "device_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM phone_models
UNION ALL
SELECT 'device_groups' AS table_name, 'device_id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "device_id") + max(CASE WHEN "device_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "device_id") - max(CASE WHEN "device_id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM device_groups
UNION ALL
SELECT 'numeric_train' AS table_name, 'Id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "Id") + max(CASE WHEN "Id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "Id") - max(CASE WHEN "Id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM numeric_train
UNION ALL
SELECT 'numeric_test' AS table_name, 'Id' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT "Id") + max(CASE WHEN "Id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       CAST(count(*) - count(DISTINCT "Id") - max(CASE WHEN "Id" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated
FROM numeric_test
