-- Each tag's leads by present outcome.
-- uses: card_tags
WITH outcomes AS (
    SELECT id, CASE WHEN bool_or(status_id = '143') THEN 'lost' WHEN bool_or(status_id = '142') THEN 'won'
                    ELSE 'open' END AS outcome
    FROM (FROM lead_changes QUALIFY updated_at_dt = max(updated_at_dt) OVER (PARTITION BY id))
    GROUP BY id
)
SELECT tag, count(*) AS n_leads, count(*) FILTER (outcome = 'won') AS n_won,
       count(*) FILTER (outcome = 'lost') AS n_lost, count(*) FILTER (outcome = 'open') AS n_open,
       count(*) FILTER (outcome IS NULL) AS n_unseen, n_won / nullif(n_won + n_lost, 0) AS win_rate
FROM card_tags LEFT JOIN outcomes ON outcomes.id = card_tags.id::VARCHAR
GROUP BY tag
