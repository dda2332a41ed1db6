-- The five commonest cut-out reasons per week and funnel type.
-- uses: snapshot_variants
WITH reasons AS (
    SELECT dt, type_funnel, lead_id, lower(trim(reson_refuse, ' ')) AS reason
    FROM snapshot_variants
    WHERE variant = 'reported' AND pipeline_id = 2289430 AND kind IN ('new_loss', 'older_loss')
      AND lead_id IS NOT NULL AND reason <> ''
)
SELECT dt, type_funnel,
       (row_number() OVER (PARTITION BY dt, type_funnel ORDER BY n_leads DESC, reason))::INT AS reason_rank,
       reason, n_leads, n_leads / n_all AS share
FROM (SELECT dt, type_funnel, reason, count(DISTINCT lead_id) AS n_leads FROM reasons GROUP BY ALL)
JOIN (SELECT dt, type_funnel, count(DISTINCT lead_id) AS n_all FROM reasons GROUP BY ALL) USING (dt, type_funnel)
QUALIFY reason_rank <= 5
