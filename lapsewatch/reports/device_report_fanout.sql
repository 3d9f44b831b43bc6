WITH live AS (
    SELECT customer_id,
           device_id,
           count(*) AS live_rows,
           count(*) FILTER ((end_ts + INTERVAL 1 SECOND)::DATE = DATE '2024-04-30') AS due_rows
    FROM {{live_device_ends}}
    WHERE kind = 'device_attr'
    GROUP BY ALL
),
subscribed AS (
    SELECT customer_id, device_id, count(*) - count(end_ts) AS open_ended, count(end_ts) AS dated
    FROM subscriptions
    GROUP BY ALL
),
reported AS (
    SELECT customer_id, device_id, count(*) AS report_rows
    FROM {{expiring_devices_by_attr}}
    GROUP BY ALL
)
SELECT customer_id,
       device_id,
       live_rows,
       due_rows,
       coalesce(open_ended, 0) AS open_subscriptions,
       coalesce(dated, 0) AS dated_subscriptions,
       report_rows
FROM reported
JOIN live USING (customer_id, device_id)
LEFT JOIN subscribed USING (customer_id, device_id)
WHERE report_rows > 1
