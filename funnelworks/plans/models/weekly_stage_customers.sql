-- Leads and groups of leads per week, funnel type and stage of the snapshot.
-- uses: snapshot_backfill, duplicate_lead_groups
SELECT dt, type_funnel, voronka, count(DISTINCT lead_id) AS n_leads,
       count(DISTINCT coalesce(group_id, lead_id)) AS n_customers
FROM snapshot_backfill LEFT JOIN duplicate_lead_groups USING (lead_id)
WHERE lead_id IS NOT NULL AND voronka IS NOT NULL
GROUP BY ALL
