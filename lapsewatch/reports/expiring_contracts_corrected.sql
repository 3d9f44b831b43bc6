WITH due AS (
    SELECT customer_id, doc_id, end_ts AS own_end_ts FROM {{expiring_contracts}}
    UNION ALL BY NAME
    SELECT customer_id, doc_id, end_ts AS attr_end_ts FROM {{expiring_contracts_by_attr}}
)
SELECT customer_id,
       doc_id,
       coalesce(parent_doc_id, doc_id) AS contract_id,
       account_code,
       nullif(doc_code, '') AS doc_code,
       min(own_end_ts) AS own_end_ts,
       min(attr_end_ts) AS attr_end_ts,
       group_emails
FROM due
JOIN billing_docs USING (doc_id)
JOIN {{customers_with_recipients}} USING (customer_id)
GROUP BY ALL
