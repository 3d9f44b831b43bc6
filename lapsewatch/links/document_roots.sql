WITH RECURSIVE documents AS (SELECT DISTINCT doc_id, parent_doc_id FROM billing_docs),
descent (doc_id, status, root_id, depth) AS (
    SELECT doc_id,
           if(parent_doc_id IS NULL, 'rooted', 'orphan'),
           if(parent_doc_id IS NULL, doc_id, NULL),
           if(parent_doc_id IS NULL, 0, NULL)
    FROM documents
    WHERE parent_doc_id IS NULL OR parent_doc_id NOT IN (SELECT doc_id FROM documents)
    UNION ALL
    SELECT child.doc_id, status, root_id, depth + 1
    FROM descent
    JOIN documents child ON child.parent_doc_id = descent.doc_id
)
SELECT doc_id, coalesce(status, 'loop') AS status, root_id, depth
FROM documents
LEFT JOIN descent USING (doc_id)
