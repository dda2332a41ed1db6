-- The highest of the statuses that a lead shows within one second.
-- uses: ladder
SELECT id, c.pipeline_id, updated_at, updated_at_dt, created_at_dt,
       first(status_id ORDER BY sort DESC, status_id DESC) AS status_id,
       CASE WHEN regexp_full_match(updated_at || max(sort), '[0-9]{1,18}') THEN (updated_at || max(sort))::BIGINT END
           AS order_key,
       count(DISTINCT status_id) AS n_statuses
FROM lead_changes c JOIN ladder USING (status_id)
WHERE sort <= 10000
GROUP BY id, c.pipeline_id, updated_at, updated_at_dt, created_at_dt
