WITH dates AS (
  SELECT Id, L0_S0_D1 AS start, list_value(*COLUMNS(* EXCLUDE (Id))) AS v, list_value(*COLUMNS('L0_.*')) AS l0 FROM date_train
  UNION ALL
  SELECT Id, L0_S0_D1, list_value(*COLUMNS(* EXCLUDE (Id))), list_value(*COLUMNS('L0_.*')) FROM date_test
), numbers AS (
  SELECT Id, list_value(*COLUMNS('L.*')) AS v, list_value(*COLUMNS('L0_.*')) AS l0, list_value(*COLUMNS('L3_.*')) AS l3,
         list_value(*COLUMNS('L0_S0_.*')) AS s0, list_value(*COLUMNS('L0_S1_.*')) AS s1 FROM numeric_train
  UNION ALL
  SELECT Id, list_value(*COLUMNS('L.*')), list_value(*COLUMNS('L0_.*')), list_value(*COLUMNS('L3_.*')),
         list_value(*COLUMNS('L0_S0_.*')), list_value(*COLUMNS('L0_S1_.*')) FROM numeric_test
), changed AS (
  SELECT *, list_filter(v, lambda x: x IS NOT NULL AND (start IS NULL OR x <> start)) AS c FROM dates
), wide AS (
  SELECT d.Id, d.start, list_sum(d.v) AS time_sum, list_avg(d.v) AS time_mean, list_max(d.v) AS max_time, list_min(d.v) AS min_time,
         c[len(c)] - c[1] AS time_diff_value, CASE WHEN c[1] <> 0 THEN c[len(c)] / c[1] END AS time_ratio_value,
         c[1] AS first_time_value, c[len(c)] AS last_time_value,
         CASE WHEN list_max(n.v) <> 0 THEN list_min(n.v) / list_max(n.v) END AS num_max_min_ratio,
         list_avg(n.l0) AS num_L0_mean, list_avg(n.l3) AS num_L3_mean, list_avg(n.s0) AS num_L0_S0_mean,
         list_avg(n.s1) AS num_L0_S1_mean, list_avg(d.l0) AS dat_L0_mean
  FROM changed d LEFT JOIN numbers n USING (Id)
), cells AS (
  SELECT Id, start, feature, round(value, 8) AS value
  FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (Id, start))))
)
SELECT Id, feature, value,
       Id - lag(Id) OVER by_value AS value_id_diff_previous, Id - lead(Id) OVER by_value AS value_id_diff_next,
       value - lag(value) OVER by_start AS time_value_diff_previous, value - lead(value) OVER by_start AS time_value_diff_next,
       Id - lag(Id) OVER by_both AS time_id_diff_previous, Id - lead(Id) OVER by_both AS time_id_diff_next
FROM cells
WINDOW by_value AS (PARTITION BY feature ORDER BY value NULLS LAST, Id),
       by_start AS (PARTITION BY feature ORDER BY start NULLS LAST, Id),
       by_both AS (PARTITION BY feature ORDER BY start NULLS LAST, value NULLS LAST, Id)
