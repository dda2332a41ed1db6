-- Stage changes that one log shows and the other lacks.
WITH saved AS (SELECT DISTINCT id, updated_at_dt, status_id FROM lead_changes),
entered AS (SELECT DISTINCT id, updated_at_dt, status_id FROM status_transitions),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY updated_at_dt) AS second_no FROM saved),
stage_changes AS (
    SELECT id, updated_at_dt, status_id
    FROM numbered n
    WHERE second_no > 1 AND NOT EXISTS (
        FROM numbered p WHERE p.id = n.id AND p.second_no = n.second_no - 1 AND p.status_id = n.status_id)
)
SELECT *, 'missing_change' AS problem FROM (FROM entered EXCEPT FROM saved)
UNION ALL
SELECT *, 'missing_transition' FROM (FROM stage_changes EXCEPT FROM entered)
