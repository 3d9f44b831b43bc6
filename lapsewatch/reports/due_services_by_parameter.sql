SELECT day_shift,
       nullif(service_name, '') AS service_name,
       DATE '2024-01-01' + day_shift AS due_date,
       count(DISTINCT subscription_id) AS subscription_count,
       count(DISTINCT customer_id) AS customer_count
FROM subscriptions
JOIN (VALUES (30), (120), (365)) shifts (day_shift)
  ON (end_ts + INTERVAL 1 SECOND)::DATE = DATE '2024-01-01' + day_shift
WHERE parent_subscription_id IS NULL
GROUP BY ALL
