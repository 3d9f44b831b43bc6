WITH running_documents AS (
    SELECT customer_id, device_id, doc_id, doc_code, remark
    FROM subscriptions s
    JOIN billing_docs USING (doc_id)
    WHERE s.end_ts IS NULL OR s.end_ts > TIMESTAMP '2024-01-01 09:00:00'
)
SELECT DISTINCT
       customer_id,
       device_id,
       end_ts,
       doc_id,
       legal_name,
       coalesce(nullif(doc_code, ''), 'Отсутствует') AS doc_code,
       coalesce(nullif(remark, ''), 'Отсутствует') AS remark,
       nullif(device_name, '') AS device_name,
       group_emails
FROM {{live_device_ends}}
LEFT JOIN running_documents USING (customer_id, device_id)
LEFT JOIN devices USING (device_id)
WHERE kind = 'device' AND (end_ts + INTERVAL 1 SECOND)::DATE = DATE '2024-04-30'
