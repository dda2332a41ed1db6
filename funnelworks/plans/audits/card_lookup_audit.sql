-- Logged leads and funnels without exactly one card in that funnel.
WITH pairs AS (
    SELECT id, coalesce(pipeline_id, '') AS pipeline_id, max(updated_at_dt) AS last_change_at
    FROM (FROM lead_changes UNION ALL BY NAME FROM status_transitions)
    GROUP BY 1, 2
), counted AS (
    SELECT pairs.*, count(card.id) AS n_cards,
           count(*) FILTER (card.pipeline_id::VARCHAR = pairs.pipeline_id) AS n_cards_in_funnel,
           count(DISTINCT coalesce(name, '')) FILTER (card.id IS NOT NULL) AS n_names
    FROM pairs LEFT JOIN lead_cards card ON card.id::VARCHAR = pairs.id
    GROUP BY ALL
)
SELECT id, pipeline_id,
       CASE WHEN n_cards = 0 THEN 'no_card' WHEN n_cards > 1 THEN 'several_cards' ELSE 'other_funnel' END AS problem,
       n_cards, n_cards_in_funnel, n_names, last_change_at
FROM counted
WHERE n_cards <> 1 OR n_cards_in_funnel = 0
