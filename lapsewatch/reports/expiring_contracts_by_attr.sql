SELECT * EXCLUDE (contract_id)
FROM {{customer_documents_by_attr}}
WHERE (end_ts + INTERVAL 1 SECOND)::DATE = DATE '2024-04-30'
