-- The numbered HTML rows of "reports", which the enclosing statement defines.
WITH rendered AS (
    SELECT *,
           [legal_name, account_code, doc_code, remark] || more_cells
               || [strftime(end_ts, '%Y-%m-%d %H:%M:%S'), group_names, group_emails] AS cells,
           '<tr><td>' || array_to_string(
               [replace(replace(replace(
                    coalesce(cell, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
                FOR cell IN cells],
               '</td><td>'
           ) || '</td></tr>' AS row_html
    FROM reports
)
SELECT section_no,
       row_number() OVER (
           PARTITION BY section_no
           ORDER BY if(section_no IN (2, 4), epoch_us(end_ts), customer_id), row_html
       ) AS line_no,
       row_html,
       customer_id,
       group_emails
FROM rendered
