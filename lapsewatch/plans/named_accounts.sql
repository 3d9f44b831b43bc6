SELECT DISTINCT
       customer_id,
       legal_name,
       lower(regexp_replace(legal_name, '[^\p{L}\p{Nd}]', '', 'g')) AS name_key
FROM customers
WHERE name_key <> ''
