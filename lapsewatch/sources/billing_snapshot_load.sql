SELECT table_name,
       column_name,
       count(cells) AS row_count,
       count(cells) FILTER (coalesce(cells ->> column_name, '') = '') AS null_count,
       count(cells) FILTER ((cells ->> column_name) = '') AS emptied_count
FROM {{billing_table_rows}}
JOIN information_schema.columns USING (table_name)
GROUP BY table_name, column_name
