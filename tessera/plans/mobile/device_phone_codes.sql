WITH numbered AS (
  SELECT device_id, phone_brand, device_model, row_number() OVER () AS rn FROM phone_models
), kept AS (
  SELECT device_id, arg_min(phone_brand, rn) AS phone_brand, arg_min(device_model, rn) AS device_model
  FROM numbered GROUP BY device_id
), k AS (SELECT *, phone_brand || device_model AS unique_brand_id FROM kept)
SELECT device_id,
       CAST(dense_rank() OVER (ORDER BY phone_brand) - 1 AS INTEGER) AS phone_brand,
       CAST(dense_rank() OVER (ORDER BY device_model) - 1 AS INTEGER) AS device_model,
       CAST(dense_rank() OVER (ORDER BY unique_brand_id) - 1 AS INTEGER) AS unique_brand_id
FROM k
