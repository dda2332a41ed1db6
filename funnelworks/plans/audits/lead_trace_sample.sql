-- The first five leads of each week, funnel and stage in the order of their digests.
WITH leads AS (
    SELECT date_trunc('week', updated_at_dt)::DATE AS dt, coalesce(pipeline_id, '') AS pipeline_id, status_id, id,
           min(updated_at_dt) AS entered_at
    FROM status_transitions
    GROUP BY 1, 2, 3, 4
)
SELECT dt, pipeline_id, status_id, (row_number() OVER (stratum ORDER BY sha256(dt || '|' || id)))::INT AS draw_no,
       id, entered_at, count(*) OVER stratum AS stratum_leads
FROM leads
WINDOW stratum AS (PARTITION BY dt, pipeline_id, status_id)
QUALIFY draw_no <= 5
