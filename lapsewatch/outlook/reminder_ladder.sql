SELECT (due_date - DATE '2024-01-01')::INT AS days_left,
       customer_id,
       kind,
       legal_name,
       count(*) AS item_count,
       min(end_ts) AS first_end_ts,
       group_emails
FROM {{live_expiry_items}}
JOIN (SELECT DISTINCT * FROM {{customers_with_recipients}}) USING (customer_id)
WHERE days_left IN (120, 90, 60, 30, 7)
GROUP BY ALL
