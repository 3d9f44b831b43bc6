SELECT customer_id,
       string_agg(group_name, ', ' ORDER BY group_name DESC) AS group_names,
       string_agg(group_code, ', ' ORDER BY group_code DESC) AS group_emails
FROM group_members
JOIN {{staff_groups}} USING (group_id)
GROUP BY customer_id
