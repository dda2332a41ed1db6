-- Moves between each pair of stages.
-- uses: ladder_moves
SELECT funnel_id, old_status_id, status_id, count(*) AS n_moves, count(DISTINCT id) AS n_leads,
       count(*) / sum(count(*)) OVER (PARTITION BY funnel_id, old_status_id) AS share
FROM ladder_moves
GROUP BY funnel_id, old_status_id, status_id
