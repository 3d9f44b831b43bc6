WITH RECURSIVE links AS {{customer_links}},
directory AS (SELECT DISTINCT customer_id, group_emails FROM {{customers_with_recipients}}),
nearest (customer_id, hops, via_customer_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM directory WHERE group_emails IS NOT NULL
    UNION ALL
    SELECT neighbour_id, min(hops) + 1, min(via_customer_id)
    FROM nearest
    JOIN links USING (customer_id)
    WHERE neighbour_id NOT IN (SELECT customer_id FROM recurring.nearest)
    GROUP BY neighbour_id
)
SELECT own.customer_id, hops, via_customer_id, via.group_emails
FROM directory own
LEFT JOIN nearest USING (customer_id)
LEFT JOIN directory via ON via.customer_id = via_customer_id
WHERE own.group_emails IS NULL
