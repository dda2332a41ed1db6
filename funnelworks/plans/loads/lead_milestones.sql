-- Each lead's milestones by both logs.
WITH leads AS (
    SELECT id, min(created_at_dt) AS created_at, min(updated_at_dt) FILTER (status_id = '142') AS first_won_at,
           min(updated_at_dt) FILTER (status_id = '143') AS first_lost_at, max(updated_at_dt) AS last_change_at
    FROM (FROM lead_changes UNION ALL BY NAME FROM status_transitions)
    GROUP BY id
), moves AS (
    SELECT id, count(*) AS n, min(updated_at_dt) AS first_move_at
    FROM (SELECT DISTINCT id, updated_at_dt, coalesce(old_status_id, '') AS origin, status_id FROM status_transitions)
    WHERE origin <> status_id
    GROUP BY id
)
SELECT id, created_at, first_move_at, first_won_at, first_lost_at, last_change_at, coalesce(n, 0) AS n_moves,
       CASE WHEN first_move_at >= created_at THEN date_diff('second', created_at, first_move_at) END
           AS seconds_to_first_move,
       CASE WHEN first_won_at >= created_at THEN date_diff('second', created_at, first_won_at) END AS seconds_to_win
FROM leads LEFT JOIN moves USING (id)
