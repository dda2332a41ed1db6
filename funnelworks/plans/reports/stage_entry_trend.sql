-- Leads entering every stage in every week of the transition log.
WITH grid AS (
    SELECT id AS funnel_id, status_id,
           unnest((SELECT generate_series(date_trunc('week', min(updated_at_dt)), max(updated_at_dt), INTERVAL 7 DAYS)
                   FROM status_transitions))::DATE AS dt
    FROM funnel_stages
), counted AS (
    SELECT grid.*, count(DISTINCT t.id) AS n_leads
    FROM grid LEFT JOIN (FROM status_transitions WHERE old_status_id IS DISTINCT FROM status_id) t
      ON t.pipeline_id = funnel_id::VARCHAR AND t.status_id = grid.status_id AND date_trunc('week', updated_at_dt) = dt
    GROUP BY ALL
)
SELECT *, n_leads - lag(n_leads) OVER weeks AS week_change,
       (n_leads - lag(n_leads) OVER weeks) / nullif(lag(n_leads) OVER weeks, 0) AS growth,
       avg(n_leads) OVER (weeks ROWS 3 PRECEDING) AS mean_4w
FROM counted
WINDOW weeks AS (PARTITION BY funnel_id, status_id ORDER BY dt)
