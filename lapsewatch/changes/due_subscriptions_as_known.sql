SELECT run_date, subscription_id, customer_id, end_ts
FROM (SELECT *, DATE '2024-01-01' + unnest(range(31))::INT AS run_date FROM {{subscription_events}})
WHERE received_ts IS NULL OR received_ts <= run_date + INTERVAL 9 HOUR
QUALIFY row_number() OVER (
            PARTITION BY run_date, subscription_id
            ORDER BY changed_ts DESC NULLS LAST, change_id DESC
        ) = 1
    AND change_type <> 'D'
    AND parent_subscription_id IS NULL
    AND (end_ts + INTERVAL 1 SECOND)::DATE = run_date + 120
