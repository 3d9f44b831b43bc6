WITH ending AS (
    SELECT DISTINCT
           *,
           subscription_id IN (SELECT subscription_id FROM {{subscription_renewals}} WHERE renewed)
               AS settled
    FROM {{subscriptions_ending_within}}
)
SELECT customer_id,
       legal_name,
       count(*) FILTER (NOT settled) AS open_count,
       count(*) FILTER (settled) AS settled_count,
       min(end_ts) FILTER (NOT settled) AS first_end_ts,
       string_agg(DISTINCT service_name, '; ' ORDER BY service_name) FILTER (NOT settled)
           AS service_names,
       group_emails
FROM ending
GROUP BY customer_id, legal_name, group_emails
HAVING open_count > 0
