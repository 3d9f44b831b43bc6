WITH terms AS {{service_terms}}
SELECT a.subscription_id AS first_id,
       b.subscription_id AS second_id,
       customer_id,
       greatest(a.begin_ts, b.begin_ts) AS overlap_begin,
       least(a.end_ts, b.end_ts) AS overlap_end
FROM terms a
JOIN terms b USING (customer_id, device_id, service_name)
WHERE first_id < second_id AND (overlap_end IS NULL OR overlap_begin < overlap_end)
