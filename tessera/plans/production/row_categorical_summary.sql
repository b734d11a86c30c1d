WITH tr AS (
  SELECT c.*, n.Response FROM categorical_train c JOIN numeric_train n USING (Id)
), long AS (
  UNPIVOT tr ON COLUMNS(* EXCLUDE (Id, Response)) INTO NAME column_name VALUE lvl
), enc AS (
  SELECT column_name, lvl, avg(Response) AS val FROM long GROUP BY column_name, lvl
), prior AS (
  SELECT avg(Response) AS p FROM tr
), pooled AS (
  SELECT 'train' AS split, * FROM categorical_train
  UNION ALL BY NAME
  SELECT 'test' AS split, * FROM categorical_test
), cells AS (
  SELECT * FROM pooled UNPIVOT INCLUDE NULLS (lvl FOR column_name IN (COLUMNS(* EXCLUDE (Id, split))))
), coded AS (
  SELECT cells.Id, cells.split,
         CASE WHEN cells.lvl IS NULL THEN NULL ELSE coalesce(enc.val, prior.p) END AS x
  FROM cells LEFT JOIN enc ON cells.column_name = enc.column_name AND cells.lvl = enc.lvl, prior
)
SELECT Id, split,
       CAST(count(*) - count(x) AS INTEGER) AS cat_nan_col_count,
       CAST(count(x) AS INTEGER) AS cat_reg_col_count,
       sum(x) AS cat_sum,
       avg(x) AS cat_mean,
       min(x) AS cat_min,
       max(x) AS cat_max
FROM coded GROUP BY Id, split
