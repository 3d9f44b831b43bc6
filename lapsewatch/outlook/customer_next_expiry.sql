SELECT customer_id,
       min(end_ts) AS next_end_ts,
       first(kind ORDER BY end_ts, kind, item_id) AS next_kind,
       first(item_id ORDER BY end_ts, kind, item_id) AS next_item_id,
       count(*) FILTER (kind = 'contract') AS contract_count,
       count(*) FILTER (kind = 'contract_attr') AS contract_attr_count,
       count(*) FILTER (kind = 'subscription') AS subscription_count,
       count(*) FILTER (kind = 'device') AS device_count,
       count(*) FILTER (kind = 'device_attr') AS device_attr_count
FROM (SELECT DISTINCT customer_id FROM customers)
LEFT JOIN {{live_expiry_items}} USING (customer_id)
GROUP BY customer_id
