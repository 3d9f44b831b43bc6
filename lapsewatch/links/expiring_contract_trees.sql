WITH RECURSIVE active AS (SELECT DISTINCT * FROM billing_docs WHERE state_id = 1),
tree (contract_id, contract_end, doc_id, doc_end, depth) AS (
    SELECT doc_id, end_ts, doc_id, end_ts, 0
    FROM active
    WHERE parent_doc_id IS NULL
      AND end_ts > TIMESTAMP '2024-01-01 09:00:00' AND end_ts <= TIMESTAMP '2024-04-30 00:00:00'
    UNION ALL
    SELECT contract_id, contract_end, child.doc_id, child.end_ts, depth + 1
    FROM tree
    JOIN active child ON child.parent_doc_id = tree.doc_id
)
SELECT contract_id,
       contract_end AS end_ts,
       count(*) - 1 AS document_count,
       max(depth) AS max_depth,
       count(*) FILTER (doc_end IS NULL OR doc_end > contract_end + INTERVAL 1 SECOND)
           AS outliving_count
FROM tree
GROUP BY contract_id, contract_end
