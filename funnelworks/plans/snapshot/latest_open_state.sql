-- Each lead's latest stage other than lost within the week of its creation.
-- uses: ladder
SELECT id, c.pipeline_id, date_trunc('week', updated_at_dt)::DATE AS dt, status_id, created_at_dt, updated_at_dt AS upd
FROM lead_changes c JOIN ladder USING (status_id)
WHERE c.pipeline_id IS NOT NULL AND status_id <> '143' AND sort <= 10000 AND date_trunc('week', created_at_dt) = dt
QUALIFY row_number() OVER (PARTITION BY id, c.pipeline_id, dt
                           ORDER BY updated_at_dt DESC, sort DESC, status_id DESC, created_at_dt DESC) = 1
