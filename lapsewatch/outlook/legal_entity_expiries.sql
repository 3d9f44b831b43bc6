SELECT name_key,
       arg_min(legal_name, customer_id) AS legal_name,
       count(DISTINCT customer_id) AS account_count,
       count(DISTINCT (kind, item_id, end_ts)) FILTER (kind IS NOT NULL) AS item_count,
       min(end_ts) AS first_end_ts
FROM {{named_accounts}}
LEFT JOIN {{live_expiry_items}} USING (customer_id)
GROUP BY name_key
HAVING item_count > 0
