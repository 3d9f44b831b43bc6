WITH RECURSIVE links AS {{customer_links}},
reach (customer_id, reached_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT neighbour_id, reached_id
    FROM reach
    JOIN links USING (customer_id)
    WHERE reached_id < neighbour_id
)
SELECT customer_id,
       min(reached_id) AS cluster_id,
       count(*) OVER (PARTITION BY min(reached_id)) AS cluster_size
FROM reach
GROUP BY customer_id
