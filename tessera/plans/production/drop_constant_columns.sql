WITH nt AS (
  SELECT * EXCLUDE (Response) FROM numeric_train
), num AS (
  SELECT * FROM nt UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (Id))))
), dat AS (
  SELECT * FROM date_train UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (Id))))
), cat AS (
  SELECT * FROM categorical_train UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (Id))))
)
SELECT 'numeric' AS family, column_name FROM num GROUP BY column_name
HAVING count(v) = 0 OR (count(v) = count(*) AND min(v) = max(v))
UNION ALL
SELECT 'date', column_name FROM dat GROUP BY column_name
HAVING count(v) = 0 OR (count(v) = count(*) AND min(v) = max(v))
UNION ALL
SELECT 'categorical', column_name FROM cat GROUP BY column_name
HAVING count(v) = 0 OR (count(v) = count(*) AND min(v) = max(v))
