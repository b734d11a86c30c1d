WITH h AS (
  SELECT Id, Response,
         (CAST(Id AS HUGEINT) * 2654435761 + 0) % 4294967296 AS hv
  FROM numeric_train
), ranked AS (
  SELECT Id, Response,
         row_number() OVER (PARTITION BY Response ORDER BY hv, Id) AS r,
         count(*) OVER (PARTITION BY Response) AS n
  FROM h
)
SELECT Id, Response, r <= floor(0.2 * n) AS is_validation FROM ranked
