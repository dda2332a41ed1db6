-- Snapshot totals for every subset of month, funnel type and stage.
-- uses: snapshot_backfill
SELECT coalesce(month, 'all') AS report_month, coalesce(type_funnel, 'all') AS type_funnel,
       coalesce(stage, 'all') AS stage, count(*) AS n_rows, count(DISTINCT lead_id) AS n_leads,
       count(DISTINCT lead_id) FILTER (voronka = 142) AS n_won, count(DISTINCT lead_id) FILTER (voronka = 143) AS n_lost
FROM (SELECT *, strftime(dt, '%Y-%m') AS month, voronka::VARCHAR AS stage FROM snapshot_backfill) snapshot
WHERE voronka IS NOT NULL
GROUP BY CUBE (month, snapshot.type_funnel, snapshot.stage)
HAVING count(*) > 0
