-- Transitions out of a stage that the lead wasn't last seen entering.
WITH moves AS (
    SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY updated_at_dt) AS second_no
    FROM (SELECT DISTINCT id, updated_at_dt, coalesce(old_status_id, '') AS old_status_id, status_id
          FROM status_transitions)
)
SELECT m.id, m.updated_at_dt, m.old_status_id, m.status_id, p.updated_at_dt AS previous_at,
       string_agg(DISTINCT p.status_id, ',' ORDER BY p.status_id) AS previous_statuses
FROM moves m JOIN moves p ON p.id = m.id AND p.second_no = m.second_no - 1
WHERE NOT EXISTS (
    FROM moves other
    WHERE other.id = m.id AND other.second_no = m.second_no AND other.status_id = m.old_status_id
      AND (other.old_status_id <> m.old_status_id OR other.status_id <> m.status_id))
GROUP BY ALL
HAVING NOT bool_or(p.status_id = m.old_status_id)
