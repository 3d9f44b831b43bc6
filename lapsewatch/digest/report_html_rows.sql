SELECT section_no, line_no, row_html FROM {{rendered_report_rows}}
UNION ALL
SELECT section_no, 0, table_header FROM {{section_layouts}}
