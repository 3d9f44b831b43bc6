WITH RECURSIVE terms AS (SELECT DISTINCT * FROM subscriptions),
chain (start_id, own_end, member_id, member_end, parent_id, passed) AS (
    SELECT subscription_id, end_ts, subscription_id, end_ts, parent_subscription_id,
           [subscription_id]
    FROM terms
    WHERE parent_subscription_id IS NOT NULL
    UNION ALL
    SELECT start_id, own_end, subscription_id, end_ts, parent_subscription_id,
           list_append(passed, subscription_id)
    FROM chain
    JOIN terms ON subscription_id = parent_id
    WHERE NOT list_contains(passed, subscription_id)
)
SELECT start_id AS subscription_id,
       (count(*) - 1)::INT AS ancestor_count,
       own_end AS end_ts,
       min(member_end) AS effective_end_ts,
       first(member_id ORDER BY member_end, len(passed)) FILTER (member_end IS NOT NULL)
           AS ended_by_id
FROM chain
GROUP BY start_id, own_end
