WITH old_items AS (FROM {{live_expiry_items}} WHERE kind <> 'subscription'),
new_items AS (
    {{>later_tables}}
    FROM {{live_expiry_items}} LEFT JOIN {{customer_recipient_lists}} USING (customer_id)
    WHERE kind <> 'subscription'
),
replaced AS (
    SELECT kind, item_id, min(due_date) AS old_due_date
    FROM old_items ANTI JOIN new_items USING (kind, item_id, due_date)
    GROUP BY ALL
)
SELECT DISTINCT
       kind,
       item_id,
       customer_id,
       due_date AS new_due_date,
       old_due_date,
       CASE WHEN notice_date < DATE '2024-02-01'
                 AND coalesce(old_due_date - 120 >= DATE '2024-02-01', true) THEN 'skipped'
            WHEN notice_date >= DATE '2024-02-01'
                 AND old_due_date - 120 < DATE '2024-02-01' THEN 'repeated' END AS effect,
       group_emails
FROM new_items
ANTI JOIN old_items USING (kind, item_id, due_date)
LEFT JOIN replaced USING (kind, item_id)
WHERE effect IS NOT NULL
