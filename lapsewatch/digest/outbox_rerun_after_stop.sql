WITH runs (run_date) AS (VALUES (DATE '2024-01-01'), (DATE '2024-01-02')),
live AS (
    SELECT *
    FROM {{owned_device_ends}}
    JOIN runs ON end_ts >= run_date + INTERVAL 9 HOUR
    WHERE kind = 'device_attr'
),
open_documents AS (
    SELECT run_date, customer_id, device_id
    FROM live
    LEFT JOIN subscriptions s USING (customer_id, device_id)
    LEFT JOIN billing_docs USING (doc_id)
    WHERE s.end_ts IS NULL
),
watched AS (
    SELECT 1 AS section_no, end_ts, group_emails FROM {{customer_documents}}
    UNION ALL
    SELECT 2, end_ts, group_emails FROM {{customer_documents_by_attr}}
    UNION ALL
    SELECT 3, end_ts, group_emails FROM {{live_subscription_rows}}
    UNION ALL
    SELECT 4, end_ts, group_emails
    FROM live
    LEFT JOIN open_documents USING (run_date, customer_id, device_id)
    WHERE (end_ts + INTERVAL 1 SECOND)::DATE = run_date + 120
),
announced AS (SELECT *, (end_ts + INTERVAL 1 SECOND)::DATE - 120 AS run_date FROM watched),
sections AS (
    SELECT run_date,
           unnest([1, 2, 3, 4]) AS section_no,
           unnest([
               'По Оборудованию',
               'По Договорам. Доп параметр',
               'По Подпискам',
               'По Дате окончания БЗ'
           ]) AS heading
    FROM runs
)
SELECT run_date,
       section_no,
       120 AS day_shift,
       heading,
       count(end_ts) AS row_count,
       coalesce(string_agg(DISTINCT group_emails, ', ' ORDER BY group_emails), '') AS mailing_list
FROM sections
LEFT JOIN announced USING (run_date, section_no)
GROUP BY run_date, section_no, heading
