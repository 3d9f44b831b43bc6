WITH live AS {{live_device_ends}},
open_documents AS (
    SELECT kind, customer_id, device_id, doc_code, remark
    FROM live
    LEFT JOIN subscriptions s USING (customer_id, device_id)
    LEFT JOIN billing_docs USING (doc_id)
    WHERE s.end_ts IS NULL
)
SELECT kind,
       customer_id,
       device_id,
       legal_name,
       account_code,
       coalesce(nullif(doc_code, ''), 'Отсутствует') AS doc_code,
       coalesce(nullif(remark, ''), 'Отсутствует') AS remark,
       nullif(device_name, '') AS device_name,
       end_ts,
       group_names,
       group_emails
FROM live
LEFT JOIN open_documents USING (kind, customer_id, device_id)
LEFT JOIN devices USING (device_id)
