-- A lead's one stage in each second in which it was saved on a ladder.
-- uses: ladder
SELECT id, updated_at_dt, funnel_id, status_id
FROM lead_changes JOIN ladder USING (pipeline_id, status_id)
QUALIFY row_number() OVER (PARTITION BY id, updated_at_dt ORDER BY sort DESC, pipeline_id DESC, status_id DESC) = 1
