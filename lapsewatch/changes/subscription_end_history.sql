WITH events AS (
    SELECT *,
           row_number() OVER in_order AS event_no,
           change_type <> 'D' AND (
               lag(change_type, 1, 'D') OVER in_order = 'D'
               OR lag(end_ts) OVER in_order IS DISTINCT FROM end_ts
           ) AS opens
    FROM {{subscription_events}}
    WINDOW in_order AS (PARTITION BY subscription_id ORDER BY changed_ts NULLS FIRST, change_id)
)
SELECT subscription_id,
       (row_number() OVER (PARTITION BY subscription_id ORDER BY event_no))::INT AS version_no,
       end_ts,
       changed_ts AS valid_from,
       (SELECT min(later.changed_ts)
        FROM events later
        WHERE later.subscription_id = e.subscription_id AND later.event_no > e.event_no
          AND (later.opens OR later.change_type = 'D')) AS valid_to
FROM events e
WHERE opens
