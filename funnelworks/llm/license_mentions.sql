-- uses: lowered_documents
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered_documents
), places AS (
    SELECT DISTINCT doc_id, label,
           unnest([i - 1 FOR i IN range(1, len(words) + 1) IF words[i:i + len(phrase) - 1] = phrase]) AS word
    FROM worded
    JOIN (
        VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
               (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
    ) AS phrases(phrase, label) ON list_has_all(words, phrase)
), found AS (
    SELECT doc_id, count(*) AS n_base, min(word) AS first_word, max(word) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)
