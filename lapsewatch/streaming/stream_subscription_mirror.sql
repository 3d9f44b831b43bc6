SELECT * FROM {{subscription_upsert}}
