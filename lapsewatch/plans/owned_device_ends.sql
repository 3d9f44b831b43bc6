-- Every combination of an owner row, a customer row and a watched end of the device.
SELECT kind, device_id, end_ts, c.*
FROM (
    SELECT 'device' AS kind, device_id, end_ts
    FROM device_addresses
    WHERE addr_type_id = 1 AND is_main = 'Y'
    UNION ALL
    SELECT 'device_attr', device_id, date_value
    FROM device_attrs
    WHERE attr_type_id IN (4849932501, 4849932601) AND display_value <> ''
)
JOIN device_owners USING (device_id)
JOIN {{customers_with_recipients}} c USING (customer_id)
