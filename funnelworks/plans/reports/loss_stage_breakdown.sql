-- Losses by funnel, stage left and stated reason.
-- uses: field_values
WITH losses AS (
    SELECT id, coalesce(pipeline_id, '') AS pipeline_id, updated_at_dt, coalesce(old_status_id, '') AS old_status_id,
           max(coalesce(lower(trim(field_value, ' ')), '')) AS reason
    FROM status_transitions t LEFT JOIN (FROM field_values WHERE field_id = 504 AND is_first) USING (custom_fields)
    WHERE status_id = '143' AND t.old_status_id IS DISTINCT FROM '143'
    GROUP BY 1, 2, 3, 4
)
SELECT pipeline_id, old_status_id, reason, coalesce(any_value(status_name), '') AS status_name, count(*) AS n_losses,
       count(DISTINCT losses.id) AS n_leads,
       count(*) / sum(count(*)) OVER (PARTITION BY pipeline_id, old_status_id) AS share_of_stage
FROM losses LEFT JOIN funnel_stages s ON s.id::VARCHAR = pipeline_id AND s.status_id = old_status_id
GROUP BY pipeline_id, old_status_id, reason
