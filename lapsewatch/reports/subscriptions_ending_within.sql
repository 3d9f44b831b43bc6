SELECT *
FROM {{live_subscription_rows}}
WHERE end_ts <= TIMESTAMP '2024-04-30 00:00:00'
