-- Every readable text of custom fields in either log, with its entries.
WITH parsed AS (
    SELECT custom_fields, CASE WHEN json_valid(custom_fields) THEN custom_fields END AS valid_text,
           from_json(valid_text, '[{"id": "BIGINT", "name": "VARCHAR", "values": [{"value": "VARCHAR"}]}]') AS entries,
           from_json(valid_text, '[{"id": "JSON", "name": "JSON", "values": [{"value": "JSON"}]}]') AS untyped
    FROM (SELECT custom_fields FROM lead_changes UNION SELECT custom_fields FROM status_transitions)
)
SELECT custom_fields, entries FROM parsed
WHERE len(untyped) = len([
    e FOR e IN untyped
    IF json_type(e.id) IN ('BIGINT', 'UBIGINT') AND json_type(e.name) = 'VARCHAR'
    AND len(e."values") = len([v FOR v IN e."values" IF json_type(v.value) = 'VARCHAR'])
])
