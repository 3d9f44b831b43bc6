-- Active contracts and their active direct addenda, once per customer of the contract.
SELECT DISTINCT
       c.customer_id,
       d.doc_id,
       k.doc_id AS contract_id,
       c.legal_name,
       if(d.doc_id = k.doc_id, c.account_code, nullif(k.doc_code, '')) AS account_code,
       nullif(d.doc_code, '') AS doc_code,
       coalesce(nullif(d.remark, ''), 'Отсутствует') AS remark,
       d.end_ts,
       c.group_names,
       c.group_emails
FROM billing_docs d
JOIN billing_docs k ON k.doc_id = coalesce(d.parent_doc_id, d.doc_id)
JOIN doc_parties p ON p.doc_id = k.doc_id
JOIN {{customers_with_recipients}} c ON c.customer_id = p.customer_id
WHERE d.state_id = 1 AND k.state_id = 1 AND k.parent_doc_id IS NULL
