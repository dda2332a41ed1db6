-- Leads per stage at each run's start, in truth and as far as was known.
-- uses: ladder
WITH leads AS (
    SELECT run_id, id, max(state) AS true_state, max(state) FILTER (ts_captured <= started_at) AS known_state
    FROM (SELECT *, {'at': updated_at_dt, 'sort': sort, 'stage': [pipeline_id, status_id]} AS state
          FROM lead_changes JOIN ladder USING (pipeline_id, status_id))
    JOIN job_runs ON updated_at_dt <= started_at
    GROUP BY run_id, id
), sightings AS (
    SELECT * FROM (SELECT run_id, id, true_state.stage, true AS is_true FROM leads)
    FULL JOIN (SELECT run_id, id, known_state.stage, true AS is_known FROM leads WHERE known_state IS NOT NULL)
    USING (run_id, id, stage)
)
SELECT run_id, stage[1]::BIGINT AS funnel_id, stage[2] AS status_id, count(is_true) AS n_true,
       count(is_known) AS n_known, count(*) FILTER (is_true AND is_known) AS n_both
FROM sightings
GROUP BY ALL
