-- The week that each scheduled run reports.
WITH dated AS (
    SELECT run_id,
           CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(ds AS DATE) END AS day
    FROM job_runs
), weeks AS (
    SELECT run_id, CASE WHEN year(day) >= 1970 THEN date_trunc('week', day)::DATE - 7 END AS week_start FROM dated
)
SELECT run_id, week_start IS NOT NULL AS valid, week_start, week_start + 6 AS week_end,
       EXISTS (FROM weeks earlier WHERE earlier.week_start = weeks.week_start AND earlier.run_id < weeks.run_id)
           AS is_rerun
FROM weeks
