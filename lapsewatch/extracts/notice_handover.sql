WITH old_items AS (FROM {{live_expiry_items}} JOIN {{customer_mailboxes}} USING (customer_id)),
new_items AS (
    {{>later_tables}}
    FROM {{live_expiry_items}} JOIN {{customer_mailboxes}} USING (customer_id)
    WHERE end_ts > TIMESTAMP '2024-02-01 09:00:00'
       OR (end_ts = TIMESTAMP '2024-02-01 09:00:00' AND kind IN ('device', 'device_attr'))
),
holders AS (SELECT DISTINCT kind, item_id, due_date, customer_id, true AS held FROM old_items)
SELECT mailbox, kind, customer_id, item_id, end_ts, notice_date,
       if(held, 'new_staff', 'new_customer') AS cause
FROM new_items
SEMI JOIN old_items a USING (kind, item_id, due_date)
ANTI JOIN old_items b USING (kind, item_id, due_date, mailbox)
LEFT JOIN holders USING (kind, item_id, due_date, customer_id)
WHERE notice_date < DATE '2024-02-01'
