-- Each state that follows a lost one, with the start of that loss and the next closing state.
-- uses: states
WITH marked AS (
    SELECT *, coalesce(lag(status_id) OVER history = '143', false) AS was_lost,
           min({'at': updated_at_dt, 'status_id': status_id}) FILTER (status_id IN ('142', '143'))
               OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closing
    FROM states
    WINDOW history AS (PARTITION BY id ORDER BY updated_at_dt)
), dated AS (
    SELECT *, max(updated_at_dt) FILTER (status_id = '143' AND NOT was_lost)
                  OVER (PARTITION BY id ORDER BY updated_at_dt) AS lost_at
    FROM marked
)
SELECT id, updated_at_dt AS reopened_at, funnel_id, status_id, lost_at,
       date_diff('second', lost_at, updated_at_dt) AS seconds_lost,
       CASE closing.status_id WHEN '142' THEN 'won' WHEN '143' THEN 'lost' ELSE 'open' END AS outcome,
       closing['at'] AS outcome_at
FROM dated
WHERE was_lost AND status_id <> '143'
