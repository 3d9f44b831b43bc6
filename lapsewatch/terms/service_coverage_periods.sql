WITH marked AS (
    SELECT *,
           coalesce(begin_ts - INTERVAL 1 SECOND > max(coalesce(end_ts, 'infinity')) OVER (
               PARTITION BY customer_id, service_name ORDER BY begin_ts, subscription_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS starts_period
    FROM {{service_terms}}
),
numbered AS (
    SELECT *,
           sum(starts_period::INT) OVER (
               PARTITION BY customer_id, service_name ORDER BY begin_ts, subscription_id
           ) AS period_no
    FROM marked
)
SELECT customer_id,
       service_name,
       min(begin_ts) AS period_begin,
       if(count(end_ts) = count(*), max(end_ts), NULL) AS period_end,
       count(*) AS subscription_count
FROM numbered
GROUP BY customer_id, service_name, period_no
