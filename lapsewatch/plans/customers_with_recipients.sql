-- Repeated customers stay repeated.
SELECT customer_id,
       nullif(legal_name, '') AS legal_name,
       nullif(account_code, '') AS account_code,
       group_names,
       group_emails
FROM customers
LEFT JOIN {{customer_recipient_lists}} USING (customer_id)
