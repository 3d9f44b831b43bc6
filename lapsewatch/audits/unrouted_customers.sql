SELECT customer_id,
       legal_name,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM group_members) THEN 'no_group'
            WHEN group_names IS NULL THEN 'no_staff_group'
            ELSE 'no_address' END AS reason,
       item_count,
       first_end_ts
FROM (
    SELECT customer_id, count(*) AS item_count, min(end_ts) AS first_end_ts
    FROM {{live_expiry_items}}
    WHERE due_date <= DATE '2024-04-30'
    GROUP BY customer_id
)
JOIN (SELECT DISTINCT * FROM {{customers_with_recipients}}) USING (customer_id)
WHERE group_emails IS NULL
