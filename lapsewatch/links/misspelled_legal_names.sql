WITH names AS (SELECT name_key, count(*) AS accounts FROM {{named_accounts}} GROUP BY name_key),
-- Each key with a wildcard in place of one letter, or put in before, between or after the letters.
patterns AS (
    SELECT name_key,
           accounts,
           unnest([
               left(name_key, kept) || '?' || substr(name_key, kept + 1),
               left(name_key, kept) || '?' || substr(name_key, kept + 2)
           ]) AS pattern
    FROM (SELECT *, unnest(range(length(name_key) + 1)) AS kept FROM names)
)
SELECT DISTINCT
       a.name_key AS first_key,
       b.name_key AS second_key,
       a.accounts AS first_accounts,
       b.accounts AS second_accounts
FROM patterns a
JOIN patterns b USING (pattern)
WHERE a.name_key < b.name_key
