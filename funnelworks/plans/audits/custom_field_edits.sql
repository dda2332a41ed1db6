-- Fields whose value differs between a lead's successive readable copies.
-- uses: readable_fields, field_values
WITH versions AS (
    SELECT id, updated_at_dt, max(custom_fields) AS new_text,
           lag(max(custom_fields)) OVER (PARTITION BY id ORDER BY updated_at_dt) AS old_text
    FROM lead_changes SEMI JOIN readable_fields USING (custom_fields)
    GROUP BY id, updated_at_dt
    QUALIFY old_text IS NOT NULL
), old_values AS (
    SELECT id, updated_at_dt, field_id, field_value AS old_value
    FROM versions JOIN field_values ON custom_fields = old_text AND is_first
), new_values AS (
    SELECT id, updated_at_dt, field_id, field_value AS new_value
    FROM versions JOIN field_values ON custom_fields = new_text AND is_first
)
SELECT id, updated_at_dt, field_id, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END AS edit_kind
FROM old_values FULL JOIN new_values USING (id, updated_at_dt, field_id)
WHERE old_value IS DISTINCT FROM new_value
