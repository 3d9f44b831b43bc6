WITH marked AS (
    SELECT *,
           changed_ts > lag(changed_ts) OVER (PARTITION BY customer_id ORDER BY changed_ts)
               + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM subscription_changes WHERE customer_id IS NOT NULL)
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY changed_ts)
               AS burst_no
    FROM marked
)
SELECT customer_id,
       min(changed_ts) AS first_ts,
       max(changed_ts) AS last_ts,
       count(*) AS change_count,
       count(*) FILTER (change_type = 'D') AS delete_count,
       min(end_ts) FILTER (change_type <> 'D') AS earliest_end_ts
FROM numbered
GROUP BY customer_id, burst_no
