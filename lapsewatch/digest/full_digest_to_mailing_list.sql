WITH summary AS (
    SELECT section_no,
           heading,
           count(line_no) AS row_count,
           coalesce(string_agg(DISTINCT group_emails, ', ' ORDER BY group_emails), '')
               AS mailing_list
    FROM {{section_layouts}}
    LEFT JOIN {{rendered_report_rows}} USING (section_no)
    GROUP BY ALL
)
SELECT *,
       (SELECT coalesce(nullif(mailing_list, ''), 'desk@billing.example')
        FROM summary
        WHERE section_no = 4) AS recipient
FROM summary
