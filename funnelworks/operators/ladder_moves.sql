-- Distinct moves between two different stages of one ladder.
-- uses: ladder
SELECT DISTINCT t.id, reached.funnel_id, t.updated_at_dt, t.old_status_id, t.status_id
FROM status_transitions t
JOIN ladder reached ON (reached.pipeline_id, reached.status_id) = (t.pipeline_id, t.status_id)
JOIN ladder origin ON (origin.pipeline_id, origin.status_id) = (t.pipeline_id, t.old_status_id)
WHERE t.old_status_id <> t.status_id
