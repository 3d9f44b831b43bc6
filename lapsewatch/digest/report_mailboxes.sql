SELECT section_no, mailbox, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM {{mailbox_report_rows}}
GROUP BY ALL
