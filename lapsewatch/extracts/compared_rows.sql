-- The distinct rows of the tables without a feed: the first column, and all cells by name.
SELECT DISTINCT
       table_name,
       (cells ->> json_keys(cells)[1])::BIGINT AS record_id,
       [{'no': no, 'name': name, 'value': nullif(cells ->> name, '')}
        FOR name, no IN json_keys(cells)] AS named_cells
FROM (
    SELECT 'customers' AS table_name, to_json(t) AS cells FROM customers t
    UNION ALL SELECT 'manager_groups', to_json(t) FROM manager_groups t
    UNION ALL SELECT 'billing_docs', to_json(t) FROM billing_docs t
    UNION ALL SELECT 'group_members', to_json(t) FROM group_members t
    UNION ALL SELECT 'doc_parties', to_json(t) FROM doc_parties t
    UNION ALL SELECT 'doc_attrs', to_json(t) FROM doc_attrs t
    UNION ALL SELECT 'device_owners', to_json(t) FROM device_owners t
    UNION ALL SELECT 'device_addresses', to_json(t) FROM device_addresses t
    UNION ALL SELECT 'device_attrs', to_json(t) FROM device_attrs t
)
