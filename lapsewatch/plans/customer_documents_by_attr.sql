-- Each customer's documents, ending at every end-date attribute of their contract.
SELECT DISTINCT d.* REPLACE (a.date_value AS end_ts)
FROM {{customer_documents}} d
JOIN doc_attrs a ON a.doc_id = d.contract_id
WHERE a.attr_code = 'END_DATE_OF_CONTRACT'
