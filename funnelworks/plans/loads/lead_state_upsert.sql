-- Each lead's winning row in the whole change log.
-- uses: ladder
SELECT id, pipeline_id, status_id, name, custom_fields, updated_at_dt,
       min(updated_at_dt) OVER (PARTITION BY id) AS first_change_at
FROM lead_changes LEFT JOIN ladder USING (pipeline_id, status_id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at_dt DESC, sort DESC NULLS LAST, ts_captured DESC,
    status_id DESC, pipeline_id DESC NULLS LAST, name DESC NULLS LAST, custom_fields DESC NULLS LAST) = 1
