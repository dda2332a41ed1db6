-- Moves per week, funnel and kind.
-- uses: ladder
WITH moves AS (
    SELECT DISTINCT id, coalesce(pipeline_id, '') AS pipeline_id, updated_at_dt,
           coalesce(old_status_id, '') AS old_status_id, status_id
    FROM status_transitions
), kinds AS (
    SELECT m.*, len(range(origin.pos + 1, reached.pos)) AS stages_between,
           CASE WHEN m.old_status_id = m.status_id THEN 'unchanged'
                WHEN origin.pos IS NULL OR reached.pos IS NULL THEN 'off_ladder'
                WHEN m.status_id = '143' THEN 'lost' WHEN m.old_status_id = '143' THEN 'reopened'
                WHEN m.status_id = '142' THEN 'won' WHEN reached.pos < origin.pos THEN 'back'
                WHEN reached.pos = origin.pos + 1 THEN 'step' ELSE 'skip' END AS move_kind
    FROM moves m
    LEFT JOIN ladder reached ON reached.pipeline_id = m.pipeline_id AND reached.status_id = m.status_id
    LEFT JOIN ladder origin ON origin.pipeline_id = m.pipeline_id AND origin.status_id = m.old_status_id
)
SELECT date_trunc('week', updated_at_dt)::DATE AS dt, pipeline_id, move_kind, count(*) AS n_moves,
       count(DISTINCT id) AS n_leads,
       sum(if(move_kind IN ('skip', 'won'), stages_between, 0))::BIGINT AS stages_skipped
FROM kinds
GROUP BY ALL
