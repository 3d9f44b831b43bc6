WITH holdings AS (
    SELECT *
    FROM (
        SELECT 'document' AS kind, doc_id AS thing_id, customer_id FROM doc_parties
        UNION
        SELECT 'device', device_id, customer_id FROM device_owners
    )
    WHERE customer_id IN (SELECT customer_id FROM customers)
)
SELECT DISTINCT a.customer_id, b.customer_id AS neighbour_id
FROM holdings a
JOIN holdings b USING (kind, thing_id)
WHERE a.customer_id <> b.customer_id
