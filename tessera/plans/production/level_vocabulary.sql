WITH cells AS (
  SELECT * FROM categorical_train UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (Id))))
), kept AS (
  SELECT column_name FROM cells GROUP BY column_name
  HAVING NOT (count(v) = 0 OR (count(v) = count(*) AND min(v) = max(v)))
), levels AS (
  SELECT DISTINCT v AS level FROM cells WHERE v IS NOT NULL AND column_name IN (SELECT column_name FROM kept)
)
SELECT level, CAST(row_number() OVER (ORDER BY level) AS INTEGER) AS level_number FROM levels
