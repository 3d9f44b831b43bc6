WITH staffed_items AS (
    SELECT i.*, group_id, date_trunc('month', due_date)::DATE AS due_month
    FROM {{live_expiry_items}} i
    JOIN group_members USING (customer_id)
    JOIN {{staff_groups}} USING (group_id)
)
SELECT ['group_month', 'group', 'month', 'all'][grouping(group_id, due_month) + 1] AS grain,
       group_id,
       due_month,
       count(DISTINCT (kind, customer_id, item_id, end_ts)) AS item_count,
       count(DISTINCT customer_id) AS customer_count
FROM staffed_items
GROUP BY CUBE (group_id, due_month)
