WITH events AS (
    SELECT *,
           lag(change_type, 1, 'D') OVER in_order <> 'D' AS existed,
           lead(received_ts) OVER in_order AS next_received_ts
    FROM {{subscription_events}}
    WINDOW in_order AS (PARTITION BY subscription_id ORDER BY changed_ts NULLS FIRST, change_id)
)
SELECT change_id,
       subscription_id,
       change_type,
       changed_ts,
       received_ts,
       CASE WHEN change_type NOT IN ('I', 'U', 'D') THEN 'unknown_type'
            WHEN change_type = 'I' AND existed THEN 'insert_of_existing'
            WHEN change_type = 'U' AND NOT existed THEN 'update_of_missing'
            WHEN change_type = 'D' AND NOT existed THEN 'delete_of_missing'
            WHEN next_received_ts < received_ts THEN 'overtaken' END AS problem
FROM events
WHERE problem IS NOT NULL
