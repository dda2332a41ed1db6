-- Leads at each stage of the main funnel per week and funnel type, against the stage before.
-- uses: ladder, snapshot_backfill
WITH counted AS (
    SELECT dt, type_funnel, status_id, ladder.status_name, pos AS ladder_position,
           count(DISTINCT lead_id)
               FILTER (regexp_full_match(status_id, '[0-9]{1,18}') AND voronka = try_cast(status_id AS BIGINT))
               AS n_leads
    FROM snapshot_backfill snapshot JOIN ladder ON ladder.funnel_id = snapshot.pipeline_id
    GROUP BY ALL
)
SELECT *, CASE WHEN status_id <> '143'
               THEN n_leads / nullif(lag(n_leads) OVER (PARTITION BY dt, type_funnel ORDER BY ladder_position), 0)
          END AS step_conversion
FROM counted
