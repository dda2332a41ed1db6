-- Transfers between funnels per week, and the leads won afterwards in the new funnel.
-- uses: states
WITH transfers AS (
    SELECT id, updated_at_dt, lag(funnel_id) OVER (PARTITION BY id ORDER BY updated_at_dt) AS from_funnel,
           funnel_id AS to_funnel
    FROM states
    QUALIFY from_funnel <> to_funnel
)
SELECT date_trunc('week', updated_at_dt)::DATE AS dt, from_funnel, to_funnel, count(*) AS n_transfers,
       count(DISTINCT id) AS n_leads, count(DISTINCT id) FILTER (won_after) AS n_won_after
FROM (SELECT *, EXISTS (FROM states s WHERE s.id = t.id AND s.funnel_id = to_funnel AND s.status_id = '142'
                                        AND s.updated_at_dt >= t.updated_at_dt) AS won_after
      FROM transfers t)
GROUP BY ALL
