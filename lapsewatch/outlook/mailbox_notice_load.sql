SELECT mailbox,
       notice_date AS run_date,
       count(*) AS item_count,
       count(DISTINCT customer_id) AS customer_count
FROM {{live_expiry_items}}
JOIN {{customer_mailboxes}} USING (customer_id)
WHERE notice_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY ALL
