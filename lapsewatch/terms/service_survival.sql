WITH periods AS (
    SELECT service_name,
           coalesce(period_end <= TIMESTAMP '2024-01-01 09:00:00', false) AS lapsed,
           if(lapsed, period_end::DATE, DATE '2024-01-01') - period_begin::DATE AS days
    FROM {{service_coverage_periods}}
    WHERE period_begin < TIMESTAMP '2024-01-01 09:00:00'
),
lengths AS (
    SELECT service_name, days, count(*) AS periods, count(*) FILTER (lapsed) AS lapses
    FROM periods
    GROUP BY ALL
),
risks AS (
    SELECT *,
           (SELECT sum(periods)
            FROM lengths l
            WHERE l.service_name = t.service_name AND l.days >= t.days) AS lasting,
           unnest([30, 120, 365, 730, 1095]) AS horizon_days
    FROM lengths t
)
SELECT service_name,
       horizon_days,
       coalesce(sum(periods) FILTER (days >= horizon_days), 0)::BIGINT AS at_risk,
       coalesce(sum(lapses) FILTER (days <= horizon_days), 0)::BIGINT AS lapsed_count,
       coalesce(product(1 - lapses / lasting) FILTER (days <= horizon_days), 1) AS survival
FROM risks
GROUP BY service_name, horizon_days
