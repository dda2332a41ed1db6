"""Expressions for parsing the JSON string in which the CRM stores a lead's custom fields.

A valid payload is an array of entries with an integer `id`, a string `name` and an array of `values`, each
an object with a string `value`. Parsing it for every log row would dominate the runtime of the jobs that use it,
so they call `compact_fields` to normalize valid payloads to one compact format. Nearly all payloads are already
in that format, and validating it and extracting values with regexes is several times cheaper than parsing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    split,
    substring_index,
    to_json,
    when,
)

from funnelworks.functions.columns import ColumnOrName, as_column
from funnelworks.functions.text import normalize_label

# Ids of the account's custom fields.
CHANNEL_FIELD_ID = 501
STAFF_SIZE_FIELD_ID = 503
REFUSAL_REASON_FIELD_ID = 504
PHONES_FIELD_ID = 505
EMAIL_FIELD_ID = 506
BUDGET_FIELD_ID = 507

# 1-based position of the refusal reason when the JSON is split on double quotes, if no earlier field is missing.
REASON_PART_INDEX = 54

_ENTRIES_SCHEMA = (
    "array<struct<id: bigint, name: string, values: array<struct<value: string>>>>"
)
_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Compact format: no whitespace, keys in a fixed order, and no extra keys except a numeric `enum`.
# Possessive quantifiers keep matching linear in time and avoid stack overflows on long input.
_UNESCAPED_CHARS_PATTERN = r'[^"\\\x00-\x1f]*+'
_STRING_PATTERN = rf'"{_UNESCAPED_CHARS_PATTERN}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS_PATTERN})*+"'
_INTEGER_PATTERN = "(?:0|-?[1-9][0-9]{0,17})"
_VALUE_PATTERN = rf'\{{"value":{_STRING_PATTERN}(?:,"enum":{_INTEGER_PATTERN})?+\}}'
_ENTRY_TAIL_PATTERN = rf',"name":{_STRING_PATTERN},"values":\[(?:{_VALUE_PATTERN}(?:,{_VALUE_PATTERN})*+)?+\]\}}'
_ENTRY_PATTERN = rf'\{{"id":{_INTEGER_PATTERN}{_ENTRY_TAIL_PATTERN}'
_COMPACT_JSON_PATTERN = rf"^\[(?:{_ENTRY_PATTERN}(?:,{_ENTRY_PATTERN})*+)?+\]\z"


def compact_fields(json_col: ColumnOrName = "custom_fields") -> Column:
    """Normalize custom fields to compact JSON, returning null for an invalid payload."""
    json_col = as_column(json_col)
    trimmed = btrim(json_col, lit(" \t\r\n"))
    # On its own, `from_json` would accept a single object as an array and ignore trailing content.
    is_valid = trimmed.like("[%]") & _has_valid_types(trimmed)
    return when(json_col.rlike(_COMPACT_JSON_PATTERN), json_col).when(
        is_valid, to_json(parse_field_entries(trimmed))
    )


def parse_field_entries(json_col: ColumnOrName) -> Column:
    """Parse a valid payload into an array of `(id, name, values)` structs."""
    return from_json(json_col, _ENTRIES_SCHEMA, _JSON_OPTIONS)


def field_value(compact_col: str, field_id: int) -> Column:
    """Extract the first value of the first entry with `field_id` from compact JSON, or null if there is none."""
    first_value_pattern = rf'\{{"id":{field_id},"name":{_STRING_PATTERN},"values":\[(?:\{{"value":({_STRING_PATTERN}))?'
    quoted_value = regexp_extract(compact_col, first_value_pattern, 1)
    has_escapes = col(compact_col).contains("\\")
    return when(has_escapes, get_json_object(quoted_value, "$")).otherwise(
        get(split(quoted_value, '"'), 1)
    )


def filter_fields(compact_col: ColumnOrName, *field_ids: int) -> Column:
    """Filter compact JSON to the entries whose id is in `field_ids`."""
    pattern = rf'\{{"id":(?:{"|".join(map(str, field_ids))}){_ENTRY_TAIL_PATTERN}'
    return concat(
        lit("["),
        array_join(regexp_extract_all(compact_col, lit(pattern), 0), ","),
        lit("]"),
    )


def stated_reason(compact_col: str) -> Column:
    """Extract the normalized refusal reason from compact JSON, or '' if there is none."""
    return coalesce(
        normalize_label(field_value(compact_col, REFUSAL_REASON_FIELD_ID)), lit("")
    )


def extract_raw_reason(json_col: ColumnOrName = "custom_fields") -> Column:
    """Extract the refusal reason by position, as the snapshot reports it, or '' if the raw JSON is too short."""
    # Cheaper than `split_part`, which materializes every part. Padding with quotes makes missing parts empty.
    padded = concat(json_col, lit('"' * REASON_PART_INDEX))
    return substring_index(substring_index(padded, '"', REASON_PART_INDEX), '"', -1)


def _has_valid_types(json_col: Column) -> Column:
    """Check that every required key is present and has the expected type.

    Uses variants because a string schema would silently coerce numbers and objects to strings.
    """

    def is_string(value: Column) -> Column:
        return schema_of_variant(value) == "STRING"

    def is_valid_entry(entry: Column) -> Column:
        has_string_values = forall(
            entry["values"], lambda item: is_string(item["value"])
        )
        return entry["id"].isNotNull() & is_string(entry["name"]) & has_string_values

    return forall(
        from_json(
            json_col, _ENTRIES_SCHEMA.replace("string", "variant"), _JSON_OPTIONS
        ),
        is_valid_entry,
    )
