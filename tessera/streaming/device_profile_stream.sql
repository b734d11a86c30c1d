WITH ev AS (
  SELECT device_id, strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS t, longitude, latitude,
         sqrt(longitude * longitude + latitude * latitude) AS d
  FROM device_events
)
SELECT device_id, CAST(count(*) AS BIGINT) AS n_events, min(t) AS first_time, max(t) AS last_time,
       max(longitude) AS longitude_max, min(longitude) AS longitude_min, avg(longitude) AS longitude_mean,
       max(latitude) AS latitude_max, min(latitude) AS latitude_min, avg(latitude) AS latitude_mean,
       max(d) AS approx_dist_max, min(d) AS approx_dist_min, avg(d) AS approx_dist_mean
FROM ev GROUP BY device_id
