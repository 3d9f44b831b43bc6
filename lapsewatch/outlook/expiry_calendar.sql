WITH days AS (
    SELECT kind, DATE '2024-01-01' + unnest(range(366))::INT AS due_date
    FROM unnest(['contract', 'contract_attr', 'subscription', 'device', 'device_attr']) kinds (kind)
)
SELECT kind,
       due_date,
       count(item_id) AS item_count,
       count(DISTINCT customer_id) AS customer_count,
       (sum(count(item_id)) OVER (PARTITION BY kind ORDER BY due_date))::BIGINT AS running_count
FROM days
LEFT JOIN {{live_expiry_items}} USING (kind, due_date)
GROUP BY kind, due_date
