-- Leads per week and stage under each tag rule.
-- uses: snapshot_variants
SELECT dt, type_funnel, voronka,
       count(DISTINCT lead_id) FILTER (variant = 'no_rule') AS leads_no_rule,
       count(DISTINCT lead_id) FILTER (variant = 'reported') AS leads_both_rule,
       count(DISTINCT lead_id) FILTER (variant = 'either_rule') AS leads_either_rule
FROM snapshot_variants
WHERE variant <> 'on_time' AND pipeline_id = 2289430
GROUP BY ALL
