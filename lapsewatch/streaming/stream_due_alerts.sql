SELECT DISTINCT
       change_id,
       subscription_id,
       customer_id,
       changed_ts,
       end_ts,
       ((end_ts + INTERVAL 1 SECOND)::DATE - changed_ts::DATE)::INT AS days_left,
       legal_name,
       group_emails
FROM subscription_changes
JOIN {{customers_with_recipients}} USING (customer_id)
WHERE change_type <> 'D' AND parent_subscription_id IS NULL
  AND end_ts > changed_ts AND days_left <= 120
