-- Every change once. Streamed in the order of arrival, its first delivery is the one kept.
SELECT id, pipeline_id, status_id, updated_at, updated_at_dt, created_at_dt, name, custom_fields,
       min(ts_captured) AS ts_captured
FROM lead_changes
GROUP BY ALL
