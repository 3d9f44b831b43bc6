-- Put in front of a statement, this makes it read the later extract.
WITH customers AS (FROM customers_later),
manager_groups AS (FROM manager_groups_later),
billing_docs AS (FROM billing_docs_later),
group_members AS (
    SELECT customer_id, group_id FROM details_later
    WHERE table_name = 'group_members' AND customer_id IS NOT NULL
),
doc_parties AS (
    SELECT doc_id, customer_id FROM details_later
    WHERE table_name = 'doc_parties' AND doc_id IS NOT NULL
),
doc_attrs AS (
    SELECT doc_id, attr_code, date_value FROM details_later
    WHERE table_name = 'doc_attrs' AND doc_id IS NOT NULL
),
device_owners AS (
    SELECT device_id, customer_id FROM details_later
    WHERE table_name = 'device_owners' AND device_id IS NOT NULL
),
device_addresses AS (
    SELECT device_id, addr_type_id, is_main, end_ts FROM details_later
    WHERE table_name = 'device_addresses' AND device_id IS NOT NULL
),
device_attrs AS (
    SELECT device_id, attr_type_id, date_value, display_value FROM details_later
    WHERE table_name = 'device_attrs' AND device_id IS NOT NULL
),
changed_subscriptions AS {{subscription_upsert}},
subscriptions AS (FROM changed_subscriptions)
