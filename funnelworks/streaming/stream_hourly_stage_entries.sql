-- Distinct entries per hour and stage, by whether they first arrived within 24 hours.
WITH entries AS (
    SELECT coalesce(pipeline_id, '') AS pipeline_id, status_id, updated_at_dt,
           min(ts_captured) > updated_at_dt + INTERVAL 24 HOURS AS late
    FROM status_transitions
    GROUP BY id, 1, 2, 3
)
SELECT date_trunc('hour', updated_at_dt) AS hour_start, pipeline_id, entries.status_id,
       coalesce(any_value(status_name), '') AS status_name, count(*) FILTER (NOT late) AS n_on_time,
       count(*) FILTER (late) AS n_late
FROM entries LEFT JOIN funnel_stages s ON s.id::VARCHAR = pipeline_id AND s.status_id = entries.status_id
GROUP BY 1, 2, 3
