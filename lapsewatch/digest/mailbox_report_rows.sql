SELECT * FROM {{rendered_report_rows}} JOIN {{customer_mailboxes}} USING (customer_id)
