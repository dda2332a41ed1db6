-- The transitions whose lead and status are numbers, typed, with their texts untouched.
SELECT id::BIGINT AS lead_id,
       CASE WHEN regexp_full_match(pipeline_id, '[0-9]{1,18}') THEN pipeline_id::BIGINT END AS pipeline_id,
       status_id::BIGINT AS status_id,
       CASE WHEN regexp_full_match(old_status_id, '[0-9]{1,18}') THEN old_status_id::BIGINT END AS old_status_id,
       updated_at_dt, created_at_dt, name, custom_fields, ts_captured
FROM status_transitions
WHERE regexp_full_match(id, '[0-9]{1,18}') AND regexp_full_match(status_id, '[0-9]{1,18}')
