-- The last week's leads per stage, redistributed eight times by the rates between consecutive weeks.
-- uses: ladder, states
WITH RECURSIVE lead_weeks AS (
    SELECT id, unnest(generate_series(date_trunc('week', min(updated_at_dt)), (SELECT max(updated_at_dt) FROM states),
                                      INTERVAL 7 DAYS)) + INTERVAL 7 DAYS AS week_end
    FROM states
    GROUP BY id
), lying AS (
    SELECT funnel_id || '/' || status_id AS stage, lead(stage) OVER (PARTITION BY w.id ORDER BY week_end) AS next_stage
    FROM lead_weeks w ASOF JOIN states s ON s.id = w.id AND week_end > updated_at_dt
), rates AS (
    SELECT stage, next_stage, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS rate
    FROM lying
    WHERE next_stage IS NOT NULL
    GROUP BY stage, next_stage
), forecast AS (
    SELECT stage, 0 AS horizon, count(*)::DOUBLE AS n FROM lying WHERE next_stage IS NULL GROUP BY stage
    UNION ALL
    SELECT coalesce(next_stage, stage), horizon + 1, sum(n * coalesce(rate, 1))
    FROM forecast LEFT JOIN rates USING (stage)
    WHERE horizon < 8
    GROUP BY 1, 2
)
SELECT funnel_id, status_id, weeks_ahead, coalesce(n, 0) AS expected_leads
FROM (SELECT *, unnest(range(9))::INT AS weeks_ahead FROM ladder)
LEFT JOIN forecast ON stage = funnel_id || '/' || status_id AND horizon = weeks_ahead
