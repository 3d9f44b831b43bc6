WITH uses (table_name, column_name, target, id) AS (
    SELECT 'group_members', 'customer_id', 'customers', customer_id FROM group_members
    UNION ALL SELECT 'group_members', 'group_id', 'groups', group_id FROM group_members
    UNION ALL SELECT 'billing_docs', 'parent_doc_id', 'documents', parent_doc_id FROM billing_docs
    UNION ALL SELECT 'doc_parties', 'doc_id', 'documents', doc_id FROM doc_parties
    UNION ALL SELECT 'doc_parties', 'customer_id', 'customers', customer_id FROM doc_parties
    UNION ALL SELECT 'doc_attrs', 'doc_id', 'documents', doc_id FROM doc_attrs
    UNION ALL SELECT 'device_owners', 'device_id', 'devices', device_id FROM device_owners
    UNION ALL SELECT 'device_owners', 'customer_id', 'customers', customer_id FROM device_owners
    UNION ALL SELECT 'device_addresses', 'device_id', 'devices', device_id FROM device_addresses
    UNION ALL SELECT 'device_attrs', 'device_id', 'devices', device_id FROM device_attrs
    UNION ALL SELECT 'subscriptions', 'customer_id', 'customers', customer_id FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'device_id', 'devices', device_id FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'doc_id', 'documents', doc_id FROM subscriptions
    UNION ALL
    SELECT 'subscriptions', 'parent_subscription_id', 'subscriptions', parent_subscription_id
    FROM subscriptions
),
known (target, id) AS (
    SELECT 'customers', customer_id FROM customers
    UNION SELECT 'groups', group_id FROM manager_groups
    UNION SELECT 'documents', doc_id FROM billing_docs
    UNION SELECT 'devices', device_id FROM devices
    UNION SELECT 'subscriptions', subscription_id FROM subscriptions
),
links AS (
    SELECT table_name, unnest(column_names) AS column_name
    FROM (VALUES
        ('group_members', ['customer_id', 'group_id']),
        ('billing_docs', ['parent_doc_id']),
        ('doc_parties', ['doc_id', 'customer_id']),
        ('doc_attrs', ['doc_id']),
        ('device_owners', ['device_id', 'customer_id']),
        ('device_addresses', ['device_id']),
        ('device_attrs', ['device_id']),
        ('subscriptions', ['customer_id', 'device_id', 'doc_id', 'parent_subscription_id'])
    ) checked (table_name, column_names)
)
SELECT table_name,
       column_name,
       count(u.target) AS row_count,
       count(u.target) - count(u.id) AS null_count,
       count(u.id) - count(k.id) AS unmatched_count,
       count(DISTINCT u.id) - count(DISTINCT k.id) AS unmatched_id_count
FROM links
LEFT JOIN uses u USING (table_name, column_name)
LEFT JOIN known k ON k.target = u.target AND k.id = u.id
GROUP BY table_name, column_name
