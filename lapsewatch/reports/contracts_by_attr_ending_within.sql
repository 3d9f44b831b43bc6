SELECT * EXCLUDE (contract_id)
FROM {{customer_documents_by_attr}}
WHERE end_ts > TIMESTAMP '2024-01-01 09:00:00' AND end_ts <= TIMESTAMP '2024-04-30 00:00:00'
