-- Log rows off their funnel's ladder, by what is wrong with them.
-- uses: ladder
WITH seen AS (
    SELECT log_name, coalesce(pipeline_id, '') AS pipeline_id, status_id, count(*) AS n_rows,
           count(DISTINCT id) AS n_leads, min(updated_at_dt) AS first_at, max(updated_at_dt) AS last_at
    FROM (SELECT *, 'lead_changes' AS log_name FROM lead_changes
          UNION ALL BY NAME SELECT *, 'status_transitions' AS log_name FROM status_transitions)
    GROUP BY 1, 2, 3
)
SELECT log_name, pipeline_id, status_id,
       CASE WHEN pipeline_id NOT IN (SELECT id::VARCHAR FROM funnel_stages) THEN 'unknown_funnel'
            WHEN status_id NOT IN (SELECT status_id FROM funnel_stages) THEN 'unknown_status'
            WHEN NOT EXISTS (FROM funnel_stages s WHERE s.id::VARCHAR = pipeline_id AND s.status_id = seen.status_id)
                THEN 'foreign_status'
            ELSE 'unsorted_stage' END AS problem,
       n_rows, n_leads, first_at, last_at
FROM seen ANTI JOIN ladder USING (pipeline_id, status_id)
