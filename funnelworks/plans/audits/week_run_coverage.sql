-- Each logged week's valid runs, and the log rows that none of them can have seen.
-- uses: run_week_bounds
WITH runs AS (
    SELECT week_start, started_at FROM run_week_bounds JOIN job_runs USING (run_id)
), weeks AS (
    SELECT dt, count(*) AS n_rows,
           count(*) FILTER (NOT EXISTS (FROM runs WHERE week_start = dt AND ts_captured <= started_at)) AS n_rows_missed
    FROM (SELECT date_trunc('week', updated_at_dt)::DATE AS dt, ts_captured
          FROM (FROM lead_changes UNION ALL BY NAME FROM status_transitions))
    GROUP BY dt
)
SELECT dt, count(started_at) AS n_runs, max(started_at) AS last_run_at, n_rows, n_rows_missed
FROM weeks LEFT JOIN runs ON week_start = dt
GROUP BY ALL
