SELECT DISTINCT
       notice_date AS run_date, kind, customer_id, item_id, end_ts,
       legal_name, account_code, group_emails
FROM {{live_expiry_items}}
JOIN {{customers_with_recipients}} USING (customer_id)
WHERE notice_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
