-- uses: lowered_documents
WITH lines AS (
    SELECT doc_id, unnest(string_split(original, chr(10))) AS line,
           generate_subscripts(string_split(original, chr(10)), 1) AS line_no,
           trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line_key
    FROM (SELECT DISTINCT * FROM lowered_documents)
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM lines
), summaries AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged
    GROUP BY doc_id
)
SELECT summaries.* FROM lowered_documents JOIN summaries USING (doc_id)
