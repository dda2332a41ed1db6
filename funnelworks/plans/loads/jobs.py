"""Load jobs that read a source folder and write tables to `target`, by default a new path in the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from funnelworks.plans.loads import (
    card_merge,
    change_log,
    erasure,
    landing,
    lead_facts,
    lead_state,
    transition_export,
)
from funnelworks.plans.snapshot.movements import MAIN_FUNNEL_ID
from funnelworks.sources.crm import (
    LOG_TABLES,
    SCHEMAS,
    Crm,
    get_landing_table,
    read_table,
    read_tables,
    union_logs,
)
from funnelworks.sources.delimited import read_delimited, write_delimited
from funnelworks.sources.folders import make_temp_path, materialise
from funnelworks.sources.table import Table

# A placeholder number that can't belong to a real customer.
SAMPLE_PHONE = "+0 (000) 000-10-00"


def log_landing_by_date(
    spark: SparkSession,
    source: str,
    *,
    days_per_batch: int = 45,
    target: str | None = None,
) -> DataFrame:
    """Ingest both raw logs into tables partitioned by change date, so the weekly job can avoid a full history scan.

    Rows are ingested unchanged in arrival order, and later runs append only new rows. Returns the union of both
    tables. Pass `target` to `weekly_funnel_snapshot` as `landed_logs`.
    """
    target = target or make_temp_path(spark, "landed-logs")
    tables = {
        log_name: get_landing_table(spark, target, log_name) for log_name in LOG_TABLES
    }
    for log_name, table in tables.items():
        landing.ingest_new_rows(
            table, read_table(spark, source, log_name), days_per_batch
        )
    columns = [
        name
        for name in tables["status_transitions"].schema.names
        if name != "change_date"
    ]
    return union_logs(
        {log_name: table.read() for log_name, table in tables.items()}
    ).select("log_name", "change_date", *columns)


def contact_erasure(
    spark: SparkSession,
    source: str,
    *,
    phones: str = SAMPLE_PHONE,
    funnel_id: int = MAIN_FUNNEL_ID,
    target: str | None = None,
) -> DataFrame:
    """Process an erasure request by deleting every lead matching `phones` from the stored logs, cards and snapshot.

    `phones` is a comma-separated list. Tables missing from `target` are first loaded from the source, which is never
    modified. Returns one row per table with its row counts before and after.
    """
    crm = Crm.read(spark, source)
    store = erasure.CustomerStore(
        spark, target or make_temp_path(spark, "store"), funnel_id
    )
    store.fill(crm)
    counts_before = materialise(store.row_counts().toDF("table_name", "rows_before"))
    store.erase(phones.split(","), crm.stages)
    return counts_before.join(
        store.row_counts().toDF("table_name", "rows_after"), "table_name"
    )


def change_log_validated_load(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Cast and clean the change log for downstream consumers.

    Valid changes are deduplicated and written to `accepted`, partitioned by date. Invalid rows are written unchanged
    to `quarantine`. Returns row and lead counts per date and verdict.
    """
    target = target or make_temp_path(spark, "change-log")
    accepted = Table(
        spark,
        f"{target}/accepted",
        change_log.ACCEPTED_SCHEMA,
        partition_by="change_date",
    )
    quarantine = Table(spark, f"{target}/quarantine", change_log.QUARANTINE_SCHEMA)
    change_log.load_changes(
        read_table(spark, source, "lead_changes"), accepted, quarantine
    )
    return change_log.build_load_report(accepted.read(), quarantine.read())


def transition_export_load(
    spark: SparkSession,
    source: str,
    *,
    export: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load the transition log from a delimited database export, preserving names and JSON strings exactly.

    Valid rows go to `typed`, which is returned, and invalid rows to `quarantine`. If no `export` path is given, the
    source's transition log is exported first.
    """
    target = target or make_temp_path(spark, "transition-log")
    if export is None:
        export = make_temp_path(spark, "transition-export")
        write_delimited(
            read_table(spark, source, "status_transitions").drop("change_date"), export
        )
    typed = Table(spark, f"{target}/typed", transition_export.TYPED_SCHEMA)
    quarantine = Table(
        spark, f"{target}/quarantine", transition_export.QUARANTINE_SCHEMA
    )
    transition_export.load_transitions(
        read_delimited(spark, export, SCHEMAS["status_transitions"]), typed, quarantine
    )
    return typed.read()


def lead_state_upsert(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Upsert the change log into a table holding the current state of every lead.

    Changes are merged one arrival month at a time, skipping months that are already up to date.
    """
    table = Table(
        spark, target or make_temp_path(spark, "lead-state"), lead_state.STATE_SCHEMA
    )
    lead_state.merge_by_month(
        table, *read_tables(spark, source, "lead_changes", "funnel_stages")
    )
    return lead_state.get_current_states(table).drop("sort", "ts_captured")


def lead_card_merge(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Deduplicate the cards to one per lead, making them safe to join, and update them from the change log.

    The source cards are not modified. `action` indicates whether a card was kept, updated or inserted.
    """
    cards, changes = read_tables(spark, source, "lead_cards", "lead_changes")
    table = Table(
        spark, target or make_temp_path(spark, "lead-cards"), card_merge.CARD_SCHEMA
    )
    deduplicated_cards = card_merge.deduplicate_cards(cards)
    # Never overwrite the result of an earlier merge with unmerged cards, even temporarily.
    if not table.folders():
        table.replace(deduplicated_cards)
        deduplicated_cards = table.read()
    table.replace(card_merge.merge_cards(deduplicated_cards, changes))
    return table.read()


def lead_stage_history(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Store the intervals that each lead spent in each stage, for point-in-time queries.

    Returns one row per stay in a stage, numbered per lead.
    """
    table = Table(
        spark,
        target or make_temp_path(spark, "stage-history"),
        lead_facts.HISTORY_SCHEMA,
    )
    table.replace(
        lead_facts.build_stage_history(
            *read_tables(spark, source, "lead_changes", "funnel_stages")
        )
    )
    return table.read()


def lead_milestones(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Store the milestone timestamps of every lead, for measuring response times and sales cycles.

    Returns one row per lead found in either log.
    """
    table = Table(
        spark,
        target or make_temp_path(spark, "lead-milestones"),
        lead_facts.MILESTONE_SCHEMA,
    )
    table.replace(
        lead_facts.build_milestones(
            *read_tables(spark, source, "lead_changes", "status_transitions")
        )
    )
    return table.read()


def custom_field_values(spark: SparkSession, source: str) -> DataFrame:
    """Flatten each lead's current custom fields into rows that reports can filter and join.

    Returns one row per value in the lead's latest parseable custom fields.
    """
    return lead_facts.get_latest_field_values(read_table(spark, source, "lead_changes"))
