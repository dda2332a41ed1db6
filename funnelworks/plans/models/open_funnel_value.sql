-- The latest budgets of the leads now in each open stage, weighted by the stage's chance of winning.
-- uses: ladder, states, field_values, stage_win_probability
WITH present AS (
    SELECT * FROM states QUALIFY updated_at_dt = max(updated_at_dt) OVER (PARTITION BY id)
), budgets AS (
    SELECT id, first(field_value::BIGINT ORDER BY updated_at_dt DESC, field_value::BIGINT DESC) AS amount
    FROM lead_changes JOIN ladder USING (pipeline_id, status_id) JOIN field_values USING (custom_fields)
    WHERE field_id = 507 AND is_first AND regexp_full_match(field_value, '[0-9]{1,18}')
    GROUP BY id
)
SELECT funnel_id, status_id, count(*) AS n_leads, count(amount) AS n_budgets,
       coalesce(sum(amount), 0)::DOUBLE AS budget, p_win, budget * p_win AS expected
FROM present LEFT JOIN budgets USING (id) JOIN stage_win_probability USING (funnel_id, status_id)
WHERE status_id NOT IN ('142', '143')
GROUP BY funnel_id, status_id, p_win
