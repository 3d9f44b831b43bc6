SELECT * EXCLUDE (kind)
FROM {{live_device_rows}}
WHERE kind = 'device_attr'
  AND end_ts > TIMESTAMP '2024-01-01 09:00:00' AND end_ts <= TIMESTAMP '2024-12-31 00:00:00'
