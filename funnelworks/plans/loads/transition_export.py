"""Load the transition log from delimited text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, struct, when

from funnelworks.functions.text import parse_bigint
from funnelworks.sources.crm import SCHEMAS
from funnelworks.sources.delimited import CORRUPT_RECORD_COLUMN, has_unparseable_value
from funnelworks.sources.table import Table

TYPED_SCHEMA = """
    lead_id bigint, pipeline_id bigint, status_id bigint, old_status_id bigint, updated_at_dt timestamp_ntz,
    created_at_dt timestamp_ntz, name string, custom_fields string, ts_captured timestamp_ntz
"""
QUARANTINE_SCHEMA = (
    f"{SCHEMAS['status_transitions']}, {CORRUPT_RECORD_COLUMN} string, verdict string"
)


def load_transitions(raw_rows: DataFrame, typed: Table, quarantine: Table) -> None:
    """Write the output of `read_delimited` to `typed`, casting ids to bigint and keeping duplicates.

    Corrupt records and rows with a non-numeric lead id or new status are quarantined. A non-numeric funnel id or old
    status becomes null. A record whose only error is its field count goes to both tables.
    The export is parsed once for both outputs.
    """
    validated = raw_rows.withColumn(
        "verdict",
        when(isnotnull(CORRUPT_RECORD_COLUMN), "broken_line")
        .when(parse_bigint("id").isNull(), "bad_id")
        .when(parse_bigint("status_id").isNull(), "bad_status"),
    )
    numeric_columns = {
        name: parse_bigint(name)
        for name in ("pipeline_id", "status_id", "old_status_id")
    }
    is_usable = (
        parse_bigint("id").isNotNull()
        & parse_bigint("status_id").isNotNull()
        & ~has_unparseable_value(raw_rows)
    )
    quarantine_flags = (
        when(isnull("verdict"), lit([False]))
        .when(is_usable, lit([False, True]))
        .otherwise(lit([True]))
    )
    routed = validated.withColumn("is_bad", explode(quarantine_flags))
    routed = routed.withColumn(
        "bad_row", when(col("is_bad"), struct(*quarantine.schema.names))
    )
    typed.replace_setting_aside(
        routed.withColumns({"lead_id": parse_bigint("id"), **numeric_columns}),
        "bad_row",
        quarantine,
    )
