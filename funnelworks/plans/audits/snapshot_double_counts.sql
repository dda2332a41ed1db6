-- Leads with more than one snapshot row at a stage in a week.
-- uses: snapshot_backfill
SELECT dt, type_funnel, voronka, lead_id, count(*) AS n_rows, count(DISTINCT [old_status_id]) AS n_old_statuses,
       count(DISTINCT custom_fields) AS n_field_versions,
       (SELECT count(*) FROM lead_cards WHERE id = lead_id) AS n_cards
FROM snapshot_backfill
WHERE lead_id IS NOT NULL AND voronka IS NOT NULL
GROUP BY dt, type_funnel, voronka, lead_id
HAVING count(*) > 1
