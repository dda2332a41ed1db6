-- Sets of tags held by at least 0.5% of the leads and by at least 5, grown one tag at a time.
-- uses: card_tags
WITH RECURSIVE singles AS (
    SELECT id, tag, count(*) OVER (PARTITION BY tag) AS n_leads, (SELECT count(DISTINCT id) FROM lead_cards) AS n_all
    FROM card_tags
    QUALIFY n_leads >= 5 AND n_leads * 200 >= n_all
), held AS (
    SELECT id, tag AS tag_set, tag AS last_tag, 1 AS n_tags, n_leads / n_all AS chance, n_all FROM singles
    UNION ALL
    SELECT held.id, held.tag_set || ',' || tag, tag, n_tags + 1, chance * n_leads / held.n_all, held.n_all
    FROM held JOIN singles ON singles.id = held.id AND tag > last_tag
    QUALIFY count(*) OVER (PARTITION BY held.tag_set, tag) >= greatest(5, held.n_all / 200)
)
SELECT tag_set, n_tags, count(*) AS n_leads, count(*) / n_all AS support, support / any_value(chance) AS lift
FROM held
GROUP BY tag_set, n_tags, n_all
