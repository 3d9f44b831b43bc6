WITH addressed AS (
    SELECT *, coalesce(group_emails, 'desk@billing.example') AS recipient
    FROM {{rendered_report_rows}}
),
tables AS (
    SELECT recipient, section_no, list(row_html ORDER BY line_no) AS table_rows
    FROM addressed
    GROUP BY ALL
),
sections AS (
    SELECT recipient,
           section_no,
           ['<h3>' || heading || '</h3>Список рассылки:<br>'
               || replace(replace(replace(recipient, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
               || '<br>']
           || if(table_rows IS NULL,
                 ['Нет данных'],
                 ['<table>', table_header] || table_rows || ['</table>']) AS lines
    FROM (SELECT DISTINCT recipient, unnest([1, 2, 3, 4, 5]) AS section_no FROM addressed)
    JOIN {{section_layouts}} USING (section_no)
    LEFT JOIN tables USING (recipient, section_no)
),
bodies AS (
    SELECT recipient,
           ['<br><br>Информация за 120 дней до наступления даты окончания '
               || 'по следующим позициям:<br>']
               || flatten(list(lines ORDER BY section_no)) AS lines
    FROM sections
    GROUP BY recipient
)
SELECT recipient, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS html
FROM bodies
