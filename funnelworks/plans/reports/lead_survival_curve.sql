-- The Kaplan-Meier curve of leads staying open, and the cumulative incidence of winning and of losing.
WITH leads AS (
    SELECT min(created_at_dt) AS started_at,
           coalesce(min(updated_at_dt) FILTER (status_id IN ('142', '143')),
                    (SELECT max(updated_at_dt) FROM lead_changes)) AS ended_at,
           first(status_id ORDER BY updated_at_dt, status_id DESC) FILTER (status_id IN ('142', '143')) AS ending
    FROM lead_changes
    GROUP BY id
), ages AS (
    SELECT (date_diff('second', started_at, ended_at) // 86400)::INT AS age_days,
           (sum(count(*)) OVER (ORDER BY age_days DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (ending = '142') AS n_won,
           count(*) FILTER (ending = '143') AS n_lost, count(*) FILTER (ending IS NULL) AS n_censored
    FROM leads
    WHERE started_at <= ended_at
    GROUP BY age_days
), curve AS (
    SELECT *, product(1 - (n_won + n_lost) / n_at_risk) OVER (ORDER BY age_days) AS still_open FROM ages
)
SELECT * EXCLUDE (open_before), sum(n_won / n_at_risk * open_before) OVER (ORDER BY age_days) AS won_by_then,
       sum(n_lost / n_at_risk * open_before) OVER (ORDER BY age_days) AS lost_by_then
FROM (SELECT *, lag(still_open, 1, 1) OVER (ORDER BY age_days) AS open_before FROM curve)
