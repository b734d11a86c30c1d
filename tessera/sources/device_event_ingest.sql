SELECT event_id, device_id, strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", longitude, latitude
FROM device_events
WHERE event_id IS NOT NULL AND device_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
