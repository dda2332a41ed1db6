-- Leads per week and stage from on-time log rows and from all of them.
-- uses: snapshot_variants
WITH leads AS (
    SELECT dt, type_funnel, voronka, bool_or(variant = 'on_time') AS on_time, bool_or(variant = 'reported') AS is_final
    FROM snapshot_variants
    WHERE variant IN ('on_time', 'reported') AND pipeline_id = 2289430 AND lead_id IS NOT NULL AND voronka IS NOT NULL
    GROUP BY dt, type_funnel, voronka, lead_id
)
SELECT dt, type_funnel, voronka, count(*) FILTER (on_time) AS leads_on_time, count(*) FILTER (is_final) AS leads_final,
       count(*) FILTER (is_final AND NOT on_time) AS leads_added,
       count(*) FILTER (on_time AND NOT is_final) AS leads_removed
FROM leads
GROUP BY ALL
