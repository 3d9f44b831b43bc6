SELECT * FROM {{owned_device_ends}} WHERE end_ts >= TIMESTAMP '2024-01-01 09:00:00'
