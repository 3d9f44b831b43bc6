SELECT s.customer_id,
       s.subscription_id,
       c.legal_name,
       c.account_code,
       nullif(d.doc_code, '') AS doc_code,
       nullif(d.remark, '') AS remark,
       nullif(s.device_label, '') AS device_name,
       nullif(s.service_name, '') AS service_name,
       s.end_ts,
       c.group_names,
       c.group_emails
FROM subscriptions s
JOIN {{customers_with_recipients}} c USING (customer_id)
JOIN billing_docs d USING (doc_id)
WHERE s.parent_subscription_id IS NULL AND s.end_ts > TIMESTAMP '2024-01-01 09:00:00'
