-- Each lead's distinct changes, cut into sessions at pauses of more than 30 minutes.
WITH marked AS (
    SELECT *, updated_at_dt > lag(updated_at_dt) OVER (PARTITION BY id ORDER BY updated_at_dt) + INTERVAL 30 MINUTES
                  AS after_pause
    FROM (SELECT DISTINCT id, updated_at_dt, status_id FROM lead_changes)
)
SELECT id, min(updated_at_dt) AS session_start, max(updated_at_dt) AS session_end, count(*) AS n_changes,
       count(DISTINCT status_id) AS n_statuses
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY updated_at_dt) AS session_no FROM marked)
GROUP BY id, session_no
