WITH addresses AS (
    SELECT device_id, max(end_ts) AS end_ts
    FROM device_addresses
    WHERE addr_type_id = 1 AND is_main = 'Y'
    GROUP BY device_id
    HAVING count(end_ts) = count(*)
)
SELECT DISTINCT
       subscription_id,
       customer_id,
       s.end_ts,
       if(a.end_ts IS NULL OR d.end_ts <= a.end_ts, 'document', 'address') AS cover,
       least(d.end_ts, a.end_ts) AS cover_end_ts
FROM subscriptions s
LEFT JOIN billing_docs d USING (doc_id)
LEFT JOIN addresses a USING (device_id)
WHERE cover_end_ts IS NOT NULL
  AND (s.end_ts IS NULL
       OR s.end_ts > greatest(cover_end_ts + INTERVAL 1 SECOND, TIMESTAMP '2024-01-01 09:00:00'))
