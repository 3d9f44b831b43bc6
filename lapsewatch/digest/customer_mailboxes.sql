WITH split AS (
    SELECT DISTINCT
           customer_id,
           translate(group_emails, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered,
           [trim(piece, ' ') FOR piece IN string_split(lowered, ',') IF contains(piece, '@')]
               AS addresses
    FROM {{customers_with_recipients}}
)
SELECT DISTINCT
       customer_id,
       unnest(if(len(addresses) > 0, addresses, ['desk@billing.example'])) AS mailbox
FROM split
