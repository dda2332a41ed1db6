-- Every value in every readable text. `is_first` marks a field's value: the first one of its first entry.
-- uses: readable_fields
WITH entries AS (
    SELECT *, entry_no = min(entry_no) OVER (PARTITION BY custom_fields, entry.id) AS is_first_entry
    FROM (SELECT custom_fields, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
          FROM readable_fields)
)
SELECT custom_fields, entry_no::INT AS entry_no, value_no::INT AS value_no, entry.id AS field_id,
       entry.name AS field_name, item.value AS field_value, is_first_entry AND value_no = 1 AS is_first
FROM (SELECT *, unnest(entry."values") AS item, generate_subscripts(entry."values", 1) AS value_no FROM entries)
