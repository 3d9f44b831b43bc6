SELECT DISTINCT subscription_id, customer_id, device_id, service_name, begin_ts, end_ts
FROM subscriptions
WHERE parent_subscription_id IS NULL AND customer_id IS NOT NULL AND service_name <> ''
  AND begin_ts IS NOT NULL AND (end_ts IS NULL OR end_ts > begin_ts)
