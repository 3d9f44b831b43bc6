SELECT run_date,
       section_no,
       'notices@billing.example' AS sender,
       'desk@billing.example' AS recipient,
       heading,
       row_count,
       mailing_list,
       '<h3>' || heading || '</h3>Список рассылки:<br>' || mailing_list || '<br>' AS section_head
FROM {{outbox_rerun_after_stop}}
WHERE run_date = DATE '2024-01-01'
