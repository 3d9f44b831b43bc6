WITH staff AS {{staff_groups}},
judged AS (
    SELECT group_id,
           group_name,
           CASE WHEN regexp_matches(group_name, '^(АО|КМ|УРП)_') THEN NULL
                WHEN group_id IN (SELECT group_id FROM staff) THEN 'loose_match'
                WHEN regexp_matches(translate(upper(ltrim(group_name, ' ')), 'AOKMYP', 'АОКМУР'),
                                    '(?s)^(АО|КМ|УРП).') THEN 'missed' END AS problem
    FROM manager_groups
),
members AS (
    SELECT DISTINCT
           m.*,
           NOT EXISTS (
               SELECT 1
               FROM group_members other
               JOIN staff USING (group_id)
               WHERE other.customer_id = m.customer_id AND other.group_id <> m.group_id
           ) AS sole
    FROM group_members m
)
SELECT group_id,
       group_name,
       problem,
       count(customer_id) AS member_count,
       count(*) FILTER (sole) AS sole_count
FROM judged
LEFT JOIN members USING (group_id)
WHERE problem IS NOT NULL
GROUP BY ALL
