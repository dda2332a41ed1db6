-- Every row of both logs with the date of its change.
SELECT log_name, updated_at_dt::DATE AS change_date, id, pipeline_id, status_id, old_status_id, updated_at,
       updated_at_dt, created_at_dt, name, custom_fields, ts_captured
FROM (
    SELECT 'lead_changes' AS log_name, * FROM lead_changes
    UNION ALL BY NAME
    SELECT 'status_transitions' AS log_name, * FROM status_transitions
)
