WITH counts AS (
    SELECT customer_id, count(*) AS item_count
    FROM {{live_expiry_items}}
    WHERE due_date <= DATE '2024-04-30'
    GROUP BY customer_id
)
SELECT group_id,
       (row_number() OVER (PARTITION BY group_id ORDER BY item_count DESC, customer_id))::INT
           AS place,
       group_name,
       customer_id,
       item_count,
       item_count / sum(item_count) OVER (PARTITION BY group_id) AS share
FROM counts
JOIN (SELECT DISTINCT * FROM group_members) USING (customer_id)
JOIN {{staff_groups}} USING (group_id)
QUALIFY place <= 5
