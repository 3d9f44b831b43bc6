WITH counted AS (
    SELECT table_name, count(cells) AS copies
    FROM {{billing_table_rows}}
    GROUP BY table_name, [nullif(cell, '') FOR cell IN (cells ->> '$.*')]
)
SELECT table_name,
       sum(copies)::BIGINT AS row_count,
       count(*) FILTER (copies > 0) AS distinct_count,
       count(*) FILTER (copies > 1) AS repeated_count,
       max(copies) AS most_copies
FROM counted
GROUP BY table_name
