WITH states AS (
    SELECT *,
           (end_ts + INTERVAL 1 SECOND)::DATE AS due_date,
           coalesce(parent_subscription_id IS NULL AND due_date = DATE '2024-04-30', false) AS due
    FROM (
        SELECT DISTINCT 'old' AS state, * FROM subscriptions
        UNION ALL BY NAME
        SELECT 'new' AS state, * FROM {{subscription_upsert}}
    )
)
SELECT subscription_id,
       CASE WHEN n.due THEN 'missed'
            WHEN n.state IS NULL THEN 'deleted'
            WHEN n.end_ts IS NULL THEN 'open_ended'
            WHEN n.due_date > DATE '2024-04-30' THEN 'extended'
            WHEN n.due_date < DATE '2024-04-30' THEN 'shortened'
            ELSE 'now_child' END AS correction,
       if(n.due, n.customer_id, o.customer_id) AS customer_id,
       o.end_ts AS old_end_ts,
       n.end_ts AS new_end_ts
FROM (SELECT * FROM states WHERE state = 'old') o
FULL JOIN (SELECT * FROM states WHERE state = 'new') n USING (subscription_id)
WHERE coalesce(o.due, false) <> coalesce(n.due, false)
