SELECT subscription_id,
       end_ts,
       last(customer_id ORDER BY run_date) AS customer_id,
       min(run_date) AS first_run,
       max(run_date) AS last_run,
       if(last_run = DATE '2024-02-01', 'open', 'closed') AS status
FROM (
    SELECT DATE '2024-01-01' AS run_date, * FROM subscriptions
    UNION ALL BY NAME
    SELECT DATE '2024-02-01' AS run_date, * FROM {{subscription_upsert}}
)
WHERE parent_subscription_id IS NULL
  AND end_ts > run_date + INTERVAL 9 HOUR AND end_ts <= run_date + INTERVAL 120 DAY
GROUP BY subscription_id, end_ts
