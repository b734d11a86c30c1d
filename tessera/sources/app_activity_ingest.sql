SELECT event_id, app_id, is_active FROM app_activity
WHERE event_id IS NOT NULL AND app_id IS NOT NULL AND is_active IN (0, 1)
