WITH attributes AS (
    SELECT DISTINCT * REPLACE (nullif(display_value, '') AS display_value)
    FROM device_attrs
    WHERE attr_type_id IN (4849932501, 4849932601)
),
parsed AS (
    SELECT *,
           trim(display_value, ' ') AS typed,
           try_strptime(typed, ['%d.%m.%Y', '%d.%m.%Y %H:%M:%S']) AS moment
    FROM attributes
)
-- A text is readable if writing out what was read gives the same text again.
SELECT device_id,
       attr_type_id,
       date_value,
       display_value,
       CASE WHEN year(moment) >= 1
             AND typed IN (strftime(moment, '%d.%m.%Y'), strftime(moment, '%d.%m.%Y %H:%M:%S'))
            THEN moment::DATE END AS shown_date,
       CASE WHEN display_value IS NULL AND date_value IS NULL THEN NULL
            WHEN display_value IS NULL THEN 'hidden'
            WHEN shown_date IS NULL THEN 'unreadable'
            WHEN date_value IS NULL THEN 'no_date'
            WHEN shown_date <> date_value::DATE THEN 'differs' END AS problem
FROM parsed
WHERE problem IS NOT NULL
