-- Leads in each stage at each day's end, found by listing every lead on every day.
-- uses: ladder, states
WITH calendar AS (
    SELECT generate_series(min(updated_at_dt)::DATE, max(updated_at_dt)::DATE, INTERVAL 1 DAY) AS dates
    FROM lead_changes
), lying AS (
    SELECT d.id, stock_date, funnel_id, status_id
    FROM (SELECT id, unnest((FROM calendar))::DATE AS stock_date FROM (SELECT DISTINCT id FROM states)) d
    ASOF JOIN states ON states.id = d.id AND (stock_date + 1)::TIMESTAMP > updated_at_dt
), both_days AS (
    SELECT * FROM (SELECT *, true AS today FROM lying)
    FULL JOIN (SELECT * REPLACE (stock_date + 1 AS stock_date), true AS yesterday FROM lying)
    USING (id, stock_date, funnel_id, status_id)
)
SELECT funnel_id, status_id, stock_date, count(today) AS n_leads, count(today) FILTER (yesterday IS NULL) AS n_in,
       count(yesterday) FILTER (today IS NULL) AS n_out
FROM (SELECT funnel_id, status_id, unnest((FROM calendar))::DATE AS stock_date FROM ladder)
LEFT JOIN both_days USING (funnel_id, status_id, stock_date)
GROUP BY ALL
