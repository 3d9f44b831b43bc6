SELECT (end_ts + INTERVAL 1 SECOND)::DATE AS due_date,
       count(*) FILTER (at_start) AS start_count,
       count(*) FILTER (NOT at_start) AS current_count
FROM (
    SELECT DISTINCT true AS at_start, * FROM subscriptions
    UNION ALL BY NAME
    SELECT false AS at_start, * FROM {{subscription_upsert}}
)
WHERE parent_subscription_id IS NULL AND end_ts > TIMESTAMP '2024-01-01 09:00:00'
GROUP BY due_date
