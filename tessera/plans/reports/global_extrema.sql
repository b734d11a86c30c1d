SELECT (SELECT min(strptime("timestamp", '%Y-%m-%d %H:%M:%S')) FROM device_events) AS event_time_min,
       (SELECT max(strptime("timestamp", '%Y-%m-%d %H:%M:%S')) FROM device_events) AS event_time_max,
       (SELECT min(L0_S0_D1) FROM date_train) AS start_time_min,
       (SELECT max(L0_S0_D1) FROM date_train) AS start_time_max
