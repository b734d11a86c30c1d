WITH p AS (
  SELECT Response AS y, CASE WHEN Id % 100 >= 50 THEN 1 ELSE 0 END AS p FROM numeric_train
), c AS (
  SELECT CAST(count_if(y = 1 AND p = 1) AS BIGINT) AS tp,
         CAST(count_if(y = 0 AND p = 0) AS BIGINT) AS tn,
         CAST(count_if(y = 0 AND p = 1) AS BIGINT) AS fp,
         CAST(count_if(y = 1 AND p = 0) AS BIGINT) AS fn
  FROM p
)
SELECT tp, tn, fp, fn,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
            ELSE (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
                 / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc
FROM c
