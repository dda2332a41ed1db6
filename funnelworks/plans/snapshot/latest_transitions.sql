-- Older leads' last move out of each stage in each week, if it advanced or reopened the lead.
-- uses: ladder
WITH latest AS (
    SELECT date_trunc('week', updated_at_dt)::DATE AS dt, id, t.pipeline_id,
           coalesce(t.old_status_id, '') AS old_status_id, t.status_id AS new_status_id, updated_at_dt AS upd,
           coalesce(origin.pos, 0) AS ind_old, coalesce(reached.pos, 0) AS ind_new
    FROM status_transitions t
    LEFT JOIN ladder reached ON reached.pipeline_id = t.pipeline_id AND reached.status_id = t.status_id
    LEFT JOIN ladder origin ON origin.pipeline_id = t.pipeline_id AND origin.status_id = coalesce(t.old_status_id, '')
    WHERE t.status_id <> '143' AND created_at_dt < dt
    QUALIFY row_number() OVER (PARTITION BY dt, id, t.pipeline_id, coalesce(t.old_status_id, '')
                               ORDER BY updated_at_dt DESC, ind_new DESC) = 1
)
SELECT *, coalesce((SELECT string_agg(status_id, ',' ORDER BY pos) FROM ladder
                    WHERE ladder.pipeline_id = latest.pipeline_id AND pos <= ind_old), '') AS stages_before
FROM latest
WHERE ind_new > ind_old OR old_status_id = '143' AND ind_new > 0
