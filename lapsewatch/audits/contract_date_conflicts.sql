WITH dates AS (
    SELECT doc_id,
           (end_ts + INTERVAL 1 SECOND)::DATE AS own_due_date,
           min((date_value + INTERVAL 1 SECOND)::DATE) AS first_attr_date,
           max((date_value + INTERVAL 1 SECOND)::DATE) AS last_attr_date
    FROM billing_docs
    JOIN doc_attrs USING (doc_id)
    WHERE parent_doc_id IS NULL AND state_id = 1
      AND attr_code = 'END_DATE_OF_CONTRACT' AND date_value IS NOT NULL
    GROUP BY ALL
)
SELECT doc_id,
       CASE WHEN first_attr_date <> last_attr_date THEN 'several_attr_days'
            WHEN own_due_date IS NULL THEN 'no_own_end'
            WHEN first_attr_date < own_due_date THEN 'attr_earlier'
            WHEN first_attr_date > own_due_date THEN 'attr_later' END AS problem,
       own_due_date,
       first_attr_date,
       last_attr_date,
       (first_attr_date - own_due_date)::INT AS day_gap
FROM dates
WHERE problem IS NOT NULL
