WITH daily AS (
    SELECT *, DATE '2024-01-01' + unnest(range(366))::INT AS calendar_date
    FROM (SELECT DISTINCT * FROM subscriptions WHERE service_name <> '')
),
judged AS (
    SELECT *,
           coalesce(begin_ts <= calendar_date, true)
               AND coalesce(end_ts > calendar_date, true) AS runs
    FROM daily
)
SELECT service_name,
       calendar_date,
       count(*) FILTER (runs) AS running_count,
       count(DISTINCT customer_id) FILTER (runs) AS customer_count
FROM judged
GROUP BY ALL
