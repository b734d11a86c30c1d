WITH ev AS (
  SELECT device_id, strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS t FROM device_events
), t0 AS (SELECT min(t) AS t0 FROM ev),
per AS (SELECT device_id, min(t) AS f, max(t) AS l, count(*) AS n FROM ev GROUP BY device_id)
SELECT device_id,
       CAST(date_diff('second', t0, f) AS BIGINT) AS first_offset_s,
       CAST(date_diff('second', t0, l) AS BIGINT) AS last_offset_s,
       CAST(date_diff('second', f, l) AS BIGINT) AS span_s,
       CAST(n AS BIGINT) AS n_events
FROM per, t0
