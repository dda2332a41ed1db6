-- What each scheduled run appends, and how many rows its week has in the end.
-- uses: run_week_bounds, snapshot_backfill
SELECT run_id, week_start AS dt, coalesce(n, 0) AS rows_written,
       coalesce(sum(n) OVER (PARTITION BY week_start), 0)::BIGINT AS week_rows
FROM run_week_bounds
LEFT JOIN (SELECT dt AS week_start, count(*) AS n FROM snapshot_backfill GROUP BY dt) USING (week_start)
