SELECT DISTINCT
       d.change_id AS delete_change_id,
       i.change_id AS insert_change_id,
       customer_id,
       device_id,
       d.changed_ts AS deleted_ts,
       i.changed_ts AS inserted_ts,
       nullif(d.service_name, '') AS old_service,
       nullif(i.service_name, '') AS new_service
FROM subscription_changes d
JOIN subscription_changes i USING (customer_id, device_id)
WHERE d.change_type = 'D' AND i.change_type = 'I' AND d.subscription_id <> i.subscription_id
  AND i.changed_ts BETWEEN d.changed_ts AND d.changed_ts + INTERVAL 24 HOUR
