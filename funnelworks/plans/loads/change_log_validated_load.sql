-- Rows and leads per change date and verdict.
WITH judged AS (
    SELECT id, updated_at_dt::DATE AS change_date,
           CASE WHEN NOT regexp_full_match(id, '[0-9]{1,18}') THEN 'bad_id'
                WHEN NOT regexp_full_match(coalesce(pipeline_id, ''), '[0-9]{1,18}') THEN 'bad_funnel'
                WHEN NOT regexp_full_match(status_id, '[0-9]{1,18}') THEN 'bad_status'
                WHEN NOT regexp_full_match(updated_at, '[0-9]{1,18}') THEN 'bad_epoch'
                WHEN updated_at::BIGINT <> epoch(updated_at_dt)::BIGINT THEN 'bad_epoch'
                WHEN created_at_dt IS NULL OR created_at_dt > updated_at_dt THEN 'bad_created'
                WHEN row_number() OVER (PARTITION BY id, pipeline_id, status_id, updated_at, updated_at_dt,
                                                     created_at_dt, name, custom_fields) = 1 THEN 'accepted'
                ELSE 'duplicate' END AS verdict
    FROM lead_changes
)
SELECT change_date, verdict, count(*) AS n_rows, count(DISTINCT id) AS n_leads FROM judged GROUP BY ALL
