-- The values in each lead's latest readable custom fields.
-- uses: readable_fields, field_values
WITH latest AS (
    SELECT id, updated_at_dt, custom_fields
    FROM lead_changes SEMI JOIN readable_fields USING (custom_fields)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at_dt DESC, custom_fields DESC) = 1
)
SELECT id, entry_no, value_no, field_id, field_name, field_value, updated_at_dt
FROM latest JOIN field_values USING (custom_fields)
