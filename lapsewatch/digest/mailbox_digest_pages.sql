WITH paged AS (
    SELECT *,
           (row_number() OVER (PARTITION BY mailbox, section_no ORDER BY line_no) + 499) // 500
               AS page_no
    FROM {{mailbox_report_rows}}
)
SELECT mailbox,
       section_no,
       page_no::INT AS page_no,
       (count(*) OVER (PARTITION BY mailbox, section_no))::INT AS page_count,
       count(*)::INT AS row_count,
       '<table>' || table_header || string_agg(row_html, '' ORDER BY line_no) || '</table>'
           AS table_html
FROM paged
JOIN {{section_layouts}} USING (section_no)
GROUP BY mailbox, section_no, page_no, table_header
