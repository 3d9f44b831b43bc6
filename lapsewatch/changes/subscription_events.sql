-- The extract's rows, which have no stamp, and the distinct changes.
SELECT DISTINCT * FROM (
    SELECT * FROM subscription_changes
    UNION ALL BY NAME
    SELECT 'I' AS change_type, * FROM subscriptions
)
