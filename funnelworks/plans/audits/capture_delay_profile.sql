-- Repeats and delays of events per log and change date.
WITH arrivals AS (
    SELECT log_name, updated_at_dt, updated_at_dt::DATE AS change_date, count(*) AS n, min(ts_captured) AS arrival,
           date_diff('second', updated_at_dt, min(ts_captured)) AS delay
    FROM (SELECT *, 'lead_changes' AS log_name FROM lead_changes
          UNION ALL BY NAME SELECT *, 'status_transitions' AS log_name FROM status_transitions)
    GROUP BY log_name, id, updated_at_dt, status_id
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY log_name, change_date ORDER BY delay)
                 // count(*) OVER (PARTITION BY log_name, change_date) AS percent_reached
    FROM arrivals
)
SELECT log_name, change_date, sum(n)::BIGINT AS n_rows, count(*) AS n_events,
       min(delay) FILTER (percent_reached >= 50) AS delay_p50, min(delay) FILTER (percent_reached >= 99) AS delay_p99,
       max(delay) AS delay_max,
       count(*) FILTER (arrival >= date_trunc('week', updated_at_dt) + INTERVAL 7 DAYS) AS n_after_week
FROM ranked
GROUP BY ALL
