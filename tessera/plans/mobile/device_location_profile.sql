SELECT device_id,
       max(longitude) AS longitude_max, min(longitude) AS longitude_min, avg(longitude) AS longitude_mean,
       max(latitude) AS latitude_max, min(latitude) AS latitude_min, avg(latitude) AS latitude_mean,
       max(sqrt(longitude * longitude + latitude * latitude)) AS approx_dist_max,
       min(sqrt(longitude * longitude + latitude * latitude)) AS approx_dist_min,
       avg(sqrt(longitude * longitude + latitude * latitude)) AS approx_dist_mean
FROM device_events
GROUP BY device_id
