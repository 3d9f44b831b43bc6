SELECT group_id, group_name, nullif(group_code, '') AS group_code
FROM manager_groups
WHERE regexp_matches(group_name, '(?s)^(АО|КМ|УРП).')
