WITH RECURSIVE chains (doc_id, top_id) AS (
    SELECT doc_id, coalesce(parent_doc_id, doc_id)
    FROM billing_docs
    WHERE parent_doc_id IS NULL OR parent_doc_id NOT IN (SELECT doc_id FROM billing_docs)
    UNION
    SELECT d.doc_id, c.top_id FROM billing_docs d JOIN chains c ON d.parent_doc_id = c.doc_id
),
active AS (
    SELECT d.doc_id,
           d.end_ts,
           CASE WHEN k.doc_id IS NULL THEN 'missing_contract'
                WHEN k.parent_doc_id IS NOT NULL THEN 'deep_addendum'
                WHEN k.state_id IS DISTINCT FROM 1 THEN 'inactive_contract' END AS fault
    FROM billing_docs d
    LEFT JOIN billing_docs k ON k.doc_id = coalesce(d.parent_doc_id, d.doc_id)
    WHERE d.state_id = 1
),
expected (kind, item_id, end_ts, fault) AS (
    SELECT 'contract', * FROM active
    UNION ALL
    SELECT 'contract_attr', active.doc_id, date_value,
           coalesce(fault, if(attr_code = 'END_DATE_OF_CONTRACT', NULL, 'misspelled_code'))
    FROM active
    JOIN chains USING (doc_id)
    JOIN doc_attrs a ON a.doc_id = top_id
    WHERE upper(trim(attr_code, ' ')) = 'END_DATE_OF_CONTRACT'
    UNION ALL
    SELECT 'subscription', subscription_id, end_ts,
           if(doc_id IN (SELECT doc_id FROM billing_docs), NULL, 'missing_document')
    FROM subscriptions
    WHERE parent_subscription_id IS NULL
    UNION ALL
    SELECT 'device', device_id, end_ts, if(is_main = 'Y', NULL, 'misspelled_code')
    FROM device_addresses
    WHERE addr_type_id = 1 AND upper(trim(is_main, ' ')) = 'Y'
    UNION ALL
    SELECT 'device_attr', device_id, date_value, if(display_value <> '', NULL, 'hidden')
    FROM device_attrs
    WHERE attr_type_id IN (4849932501, 4849932601)
)
SELECT kind, item_id, end_ts, if(count(fault) < count(*), 'no_customer', min(fault)) AS reason
FROM expected
ANTI JOIN {{live_expiry_items}} USING (kind, item_id, end_ts)
WHERE (end_ts > TIMESTAMP '2024-01-01 09:00:00'
       OR (end_ts = TIMESTAMP '2024-01-01 09:00:00' AND kind IN ('device', 'device_attr')))
  AND (end_ts + INTERVAL 1 SECOND)::DATE <= DATE '2024-04-30'
GROUP BY kind, item_id, end_ts
