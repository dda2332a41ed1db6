SELECT doc_id, coalesce(text, '') AS original,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM documents
WHERE doc_id IS NOT NULL
