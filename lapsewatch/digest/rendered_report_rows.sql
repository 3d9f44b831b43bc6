WITH reports AS (
    SELECT 1 AS section_no, [device_name] AS more_cells, * FROM {{expiring_devices}}
    UNION ALL BY NAME
    SELECT 2 AS section_no, [] AS more_cells, * FROM {{expiring_contracts}}
    UNION ALL BY NAME
    SELECT 3 AS section_no, [] AS more_cells, * FROM {{expiring_contracts_by_attr}}
    UNION ALL BY NAME
    SELECT 4 AS section_no, [device_name, service_name] AS more_cells, *
    FROM {{expiring_subscriptions}}
    UNION ALL BY NAME
    SELECT 5 AS section_no, [device_name] AS more_cells, * FROM {{expiring_devices_by_attr}}
)
SELECT * FROM {{rows_of_reports}}
