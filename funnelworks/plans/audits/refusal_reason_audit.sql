-- Losses per week by how the cut-out reason compares with the stated one.
-- uses: readable_fields, field_values
WITH losses AS (
    SELECT DISTINCT id, updated_at_dt, coalesce(custom_fields, '') AS custom_fields
    FROM status_transitions WHERE status_id = '143'
), reasons AS (
    SELECT date_trunc('week', updated_at_dt)::DATE AS dt, split_part(custom_fields, '"', 54) AS cut,
           coalesce(field_value, '') AS stated, custom_fields IN (SELECT custom_fields FROM readable_fields) AS readable
    FROM losses LEFT JOIN (FROM field_values WHERE field_id = 504 AND is_first) USING (custom_fields)
)
SELECT dt,
       CASE WHEN NOT readable THEN 'unreadable' WHEN cut = '' AND stated = '' THEN 'no_reason'
            WHEN cut = stated THEN 'agree' WHEN stated = '' THEN 'spurious' WHEN cut = '' THEN 'missed'
            ELSE 'differ' END AS verdict,
       count(*) AS n_losses, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM reasons
GROUP BY dt, verdict
