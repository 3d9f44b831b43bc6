SELECT nullif(service_name, '') AS service_name,
       year(end_ts + INTERVAL 1 SECOND)::INT AS due_year,
       count(*) AS subscription_count,
       count(*) FILTER (begin_ts::DATE > (end_ts + INTERVAL 1 SECOND)::DATE - 120) AS short_count,
       short_count / subscription_count AS short_share
FROM (SELECT DISTINCT * FROM subscriptions)
WHERE parent_subscription_id IS NULL AND end_ts > begin_ts
GROUP BY 1, 2
