SELECT * EXCLUDE (contract_id)
FROM {{customer_documents}}
WHERE (end_ts + INTERVAL 1 SECOND)::DATE = DATE '2024-04-30'
