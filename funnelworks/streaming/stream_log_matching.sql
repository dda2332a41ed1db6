-- Each delivered transition with the first equal change that arrived within an hour of it.
SELECT t.id, t.updated_at_dt, t.status_id, t.ts_captured, count(c.id) > 0 AS confirmed,
       min(c.ts_captured) AS confirmed_at
FROM status_transitions t
LEFT JOIN lead_changes c ON c.id = t.id AND c.updated_at_dt = t.updated_at_dt AND c.status_id = t.status_id
                        AND abs(date_diff('second', t.ts_captured, c.ts_captured)) <= 3600
GROUP BY ALL
