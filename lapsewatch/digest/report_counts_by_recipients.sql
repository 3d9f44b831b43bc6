SELECT group_emails,
       count(legal_name) AS legal_name_count,
       count(account_code) AS account_code_count,
       count(doc_code) AS doc_code_count,
       count(remark) AS remark_count,
       count(device_name) AS device_name_count,
       count(service_name) AS service_name_count,
       count(end_ts) AS end_ts_count,
       count(group_names) AS group_names_count
FROM {{expiring_subscriptions}}
WHERE group_emails IS NOT NULL
GROUP BY group_emails
