-- Leads and wins by first channel, and wins by last channel.
-- uses: field_values
WITH touches AS (
    SELECT id, updated_at_dt, nullif(field_value, '') AS channel,
           min(updated_at_dt) FILTER (status_id = '142') OVER (PARTITION BY id) AS won_at
    FROM lead_changes LEFT JOIN (FROM field_values WHERE field_id = 501 AND is_first) USING (custom_fields)
), leads AS (
    SELECT won_at IS NOT NULL AS won,
           coalesce(any_value(channel ORDER BY updated_at_dt, channel DESC), '') AS first_channel,
           coalesce(any_value(channel ORDER BY updated_at_dt DESC, channel DESC) FILTER (updated_at_dt <= won_at), '')
               AS last_channel
    FROM touches
    GROUP BY id, won_at
)
SELECT channel, coalesce(n, 0) AS n_leads, coalesce(first_wins, 0) AS won_first_touch,
       coalesce(last_wins, 0) AS won_last_touch, first_wins / n AS win_rate
FROM (SELECT first_channel AS channel, count(*) AS n, count(*) FILTER (won) AS first_wins FROM leads GROUP BY 1)
FULL JOIN (SELECT last_channel AS channel, count(*) AS last_wins FROM leads WHERE won GROUP BY 1) USING (channel)
