SELECT * EXCLUDE (change_id, change_type, changed_ts, received_ts), change_id AS last_change_id
FROM {{subscription_events}}
QUALIFY change_type <> 'D' AND row_number() OVER (
    PARTITION BY subscription_id ORDER BY changed_ts DESC NULLS LAST, change_id DESC
) = 1
