-- Each lead's distinct tags as labels.
SELECT DISTINCT id, lower(trim(piece, ' ')) AS tag
FROM (SELECT id, unnest(string_split(tags, ',')) AS piece FROM lead_cards)
WHERE tag <> ''
