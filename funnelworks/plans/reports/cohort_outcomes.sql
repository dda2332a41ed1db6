-- Leads of each creation week that were ever won or lost by each age in weeks.
WITH leads AS (
    SELECT date_trunc('week', min(created_at_dt))::DATE AS cohort,
           min(updated_at_dt) FILTER (status_id = '142') AS won_at,
           min(updated_at_dt) FILTER (status_id = '143') AS lost_at,
           (SELECT date_trunc('week', max(updated_at_dt))::DATE FROM lead_changes) AS last_week
    FROM lead_changes
    GROUP BY id
), aged AS (
    SELECT *, unnest(generate_series(0, (last_week - cohort) // 7))::INT AS age_weeks FROM leads
)
SELECT cohort, age_weeks, count(*) AS cohort_size, count(*) FILTER (won_at < cohort + 7 * (age_weeks + 1)) AS n_won,
       count(*) FILTER (lost_at < cohort + 7 * (age_weeks + 1)) AS n_lost, n_won / cohort_size AS win_rate
FROM aged
GROUP BY cohort, age_weeks
