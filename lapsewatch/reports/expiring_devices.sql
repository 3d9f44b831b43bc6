SELECT * EXCLUDE (kind)
FROM {{live_device_rows}}
WHERE kind = 'device' AND (end_ts + INTERVAL 1 SECOND)::DATE = DATE '2024-04-30'
