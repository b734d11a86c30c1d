SELECT device_id,
       CAST(dense_rank() OVER (ORDER BY "group") - 1 AS INTEGER) AS group_code,
       CAST(dense_rank() OVER (ORDER BY age) - 1 AS INTEGER) AS age_code
FROM device_groups
