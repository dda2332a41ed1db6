-- uses: lowered_documents
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM lowered_documents
WINDOW same AS (PARTITION BY text)
