SELECT row_number() OVER (
           ORDER BY end_ts, legal_name NULLS FIRST, account_code NULLS FIRST, doc_code NULLS FIRST,
                    remark NULLS FIRST, device_name NULLS FIRST, service_name NULLS FIRST,
                    group_names NULLS FIRST, group_emails NULLS FIRST
       ) AS line_no,
       * EXCLUDE (customer_id, subscription_id)
FROM {{expiring_subscriptions}}
