-- Leads credited with each step, seen at it, and seen at all steps up to it in order.
-- uses: ladder
WITH RECURSIVE steps AS (
    SELECT *, (row_number() OVER (PARTITION BY funnel_id ORDER BY pos))::INT AS step_no
    FROM ladder WHERE status_id <> '143'
), visits AS (
    SELECT DISTINCT id, funnel_id, step_no, updated_at_dt FROM lead_changes JOIN steps USING (pipeline_id, status_id)
), in_order AS (
    SELECT id, funnel_id, step_no, min(updated_at_dt) AS reached_at FROM visits WHERE step_no = 1 GROUP BY ALL
    UNION ALL
    SELECT v.id, v.funnel_id, v.step_no, min(v.updated_at_dt)
    FROM in_order o
    JOIN visits v ON (v.id, v.funnel_id, v.step_no) = (o.id, o.funnel_id, o.step_no + 1) AND updated_at_dt >= reached_at
    GROUP BY ALL
)
SELECT funnel_id, step_no, status_id,
       (SELECT count(DISTINCT id) FROM visits v WHERE v.funnel_id = s.funnel_id AND v.step_no >= s.step_no)
           AS n_credited,
       (SELECT count(DISTINCT id) FROM visits v WHERE v.funnel_id = s.funnel_id AND v.step_no = s.step_no)
           AS n_visited,
       (SELECT count(*) FROM in_order o WHERE o.funnel_id = s.funnel_id AND o.step_no = s.step_no) AS n_in_order
FROM steps s
