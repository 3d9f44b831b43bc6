WITH terms AS (SELECT * FROM {{service_terms}} WHERE device_id IS NOT NULL)
SELECT t.subscription_id,
       t.customer_id,
       t.service_name,
       t.end_ts,
       later.subscription_id AS successor_id,
       (later.begin_ts::DATE - (t.end_ts + INTERVAL 1 SECOND)::DATE)::INT AS gap_days,
       coalesce(gap_days <= 30, false) AS renewed
FROM terms t
LEFT JOIN terms later
  ON later.customer_id = t.customer_id AND later.device_id = t.device_id
 AND later.service_name = t.service_name AND later.begin_ts > t.begin_ts
WHERE t.end_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY t.subscription_id ORDER BY later.begin_ts, later.subscription_id
) = 1
