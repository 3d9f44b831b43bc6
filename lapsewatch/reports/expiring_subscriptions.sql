SELECT *
FROM {{live_subscription_rows}}
WHERE (end_ts + INTERVAL 1 SECOND)::DATE = DATE '2024-04-30'
