-- Open leads whose last stay began more than 14 days before the log ends.
-- uses: ladder, stays
SELECT id, funnel_id, status_id, status_name, first_at AS entered_at, last_at AS last_saved_at,
       (date_diff('second', first_at, log_end) // 86400)::INT AS days_in_stage,
       coalesce((SELECT max(name) FROM lead_cards card WHERE card.id::VARCHAR = stay.id), '') AS name_lead
FROM (SELECT *, (SELECT max(updated_at_dt) FROM lead_changes) AS log_end FROM stays) stay
JOIN ladder USING (funnel_id, status_id)
WHERE next_at IS NULL AND status_id NOT IN ('142', '143') AND first_at + INTERVAL 14 DAYS < log_end
