WITH per_code AS (
    SELECT doc_id, attr_code, max(date_value) AS latest, count(DISTINCT date_value) AS different
    FROM doc_attrs
    WHERE attr_code IN ('END_DATE_OF_CONTRACT', 'SIGN_DATE', 'REVIEW_DATE')
    GROUP BY ALL
)
SELECT doc_id,
       end_ts,
       max(latest) FILTER (attr_code = 'END_DATE_OF_CONTRACT') AS attr_end_ts,
       max(latest) FILTER (attr_code = 'SIGN_DATE') AS sign_ts,
       max(latest) FILTER (attr_code = 'REVIEW_DATE') AS review_ts,
       coalesce(max(different), 0) > 1 AS ambiguous
FROM billing_docs
LEFT JOIN per_code USING (doc_id)
GROUP BY doc_id, end_ts
