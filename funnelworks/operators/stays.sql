-- Unbroken runs of a lead's states in one stage.
-- uses: states
WITH marked AS (
    SELECT *, (funnel_id, status_id) IS DISTINCT FROM
              lag((funnel_id, status_id)) OVER (PARTITION BY id ORDER BY updated_at_dt) AS begins
    FROM states
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY id ORDER BY updated_at_dt)::BIGINT AS stay_no FROM marked
)
SELECT id, stay_no, funnel_id, status_id, min(updated_at_dt) AS first_at, max(updated_at_dt) AS last_at,
       lead(min(updated_at_dt)) OVER (PARTITION BY id ORDER BY stay_no) AS next_at, count(*) AS n_states
FROM numbered
GROUP BY id, stay_no, funnel_id, status_id
