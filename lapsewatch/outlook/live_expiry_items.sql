SELECT *, (end_ts + INTERVAL 1 SECOND)::DATE AS due_date, due_date - 120 AS notice_date
FROM (
    SELECT 'contract' AS kind, customer_id, doc_id AS item_id, end_ts
    FROM {{customer_documents}}
    WHERE end_ts > TIMESTAMP '2024-01-01 09:00:00'
    UNION
    SELECT 'contract_attr', customer_id, doc_id, end_ts
    FROM {{customer_documents_by_attr}}
    WHERE end_ts > TIMESTAMP '2024-01-01 09:00:00'
    UNION
    SELECT 'subscription', customer_id, subscription_id, end_ts FROM {{live_subscription_rows}}
    UNION
    SELECT kind, customer_id, device_id, end_ts FROM {{live_device_ends}}
)
