-- Each table's rows as JSON, after a null that stands for the table itself.
SELECT table_name, unnest(list_prepend(NULL, coalesce(all_rows, []))) AS cells
FROM (VALUES
    ('customers', (SELECT list(to_json(t)) FROM customers t)),
    ('manager_groups', (SELECT list(to_json(t)) FROM manager_groups t)),
    ('group_members', (SELECT list(to_json(t)) FROM group_members t)),
    ('billing_docs', (SELECT list(to_json(t)) FROM billing_docs t)),
    ('doc_parties', (SELECT list(to_json(t)) FROM doc_parties t)),
    ('doc_attrs', (SELECT list(to_json(t)) FROM doc_attrs t)),
    ('devices', (SELECT list(to_json(t)) FROM devices t)),
    ('device_owners', (SELECT list(to_json(t)) FROM device_owners t)),
    ('device_addresses', (SELECT list(to_json(t)) FROM device_addresses t)),
    ('device_attrs', (SELECT list(to_json(t)) FROM device_attrs t)),
    ('subscriptions', (SELECT list(to_json(t)) FROM subscriptions t))
) billing_tables (table_name, all_rows)
