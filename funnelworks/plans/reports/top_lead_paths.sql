-- Each funnel's twenty commonest orders of first visits.
-- uses: ladder
WITH paths AS (
    SELECT funnel_id, string_agg(status_id, '>' ORDER BY first_at, pos) AS path
    FROM (SELECT id, funnel_id, status_id, pos, min(updated_at_dt) AS first_at
          FROM lead_changes JOIN ladder USING (pipeline_id, status_id) GROUP BY ALL)
    GROUP BY id, funnel_id
)
SELECT funnel_id, (row_number() OVER (PARTITION BY funnel_id ORDER BY count(*) DESC, path))::INT AS path_rank, path,
       count(*) AS n_leads, count(*) / sum(count(*)) OVER (PARTITION BY funnel_id) AS share
FROM paths
GROUP BY funnel_id, path
QUALIFY path_rank <= 20
