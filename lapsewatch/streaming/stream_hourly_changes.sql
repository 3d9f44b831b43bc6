WITH changes AS (
    SELECT DISTINCT
           *,
           changed_ts::DATE + INTERVAL 9 HOUR AS same_day_run,
           if(changed_ts <= same_day_run, same_day_run, same_day_run + INTERVAL 1 DAY) AS next_run
    FROM subscription_changes
)
SELECT date_trunc('hour', changed_ts) AS hour_start,
       change_type,
       count(*) AS change_count,
       count(*) FILTER (received_ts > next_run) AS missed_run_count,
       max(received_ts) AS last_received_ts
FROM changes
GROUP BY ALL
