-- Each lead's present and furthest stage in each funnel.
-- uses: ladder
SELECT id, funnel_id, first(status_id ORDER BY updated_at_dt DESC, pos DESC) AS status_id,
       max(updated_at_dt) AS last_change_at, coalesce(max(pos) FILTER (status_id <> '143'), 0) AS furthest_position,
       first(updated_at_dt ORDER BY pos DESC, updated_at_dt) FILTER (status_id <> '143') AS furthest_at,
       bool_or(status_id = '143') AS ever_lost
FROM lead_changes JOIN ladder USING (pipeline_id, status_id)
GROUP BY id, funnel_id
