"""Schemas and readers for the CRM tables.

A source is a directory that stores each table as a Parquet file or directory named `<table>.parquet`. A log
directory may be partitioned by change date, e.g. `change_date=2024-01-08`, so jobs for specific weeks can
prune the other dates. A source such as `catalog:crm.` refers to the catalog tables `crm.<table>` instead.
"""

from collections.abc import Container
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from funnelworks.sources.table import Table

# Prefix that marks a source or target as a name in the session catalog.
CATALOG_PREFIX = "catalog:"

LOG_TABLES = ("lead_changes", "status_transitions")

SCHEMAS = {
    # A snapshot of the lead each time it is saved, whether or not its stage changed.
    "lead_changes": """
        id string, pipeline_id string, status_id string, updated_at string, updated_at_dt timestamp_ntz,
        created_at_dt timestamp_ntz, name string, custom_fields string, ts_captured timestamp_ntz
    """,
    # One row each time a lead's stage changes.
    "status_transitions": """
        id string, pipeline_id string, status_id string, old_status_id string, updated_at string,
        updated_at_dt timestamp_ntz, created_at_dt timestamp_ntz, name string, custom_fields string,
        ts_captured timestamp_ntz
    """,
    # The lead's current card. A lead may have none or several.
    "lead_cards": "id bigint, pipeline_id bigint, name string, tags string",
    # Account settings: one row per funnel (`id`) and stage.
    "funnel_stages": "id bigint, status_id string, status_name string, status_sort string",
    # Scheduler runs of the weekly job.
    "job_runs": "run_id bigint, ds string, started_at timestamp_ntz",
    # Account settings: the standard refusal reasons.
    "refusal_reasons": "reason_id bigint, reason_name string",
    # Free-text reasons labelled manually by staff. A null or unknown `reason_id` means no standard reason applies.
    "reason_examples": "example_id bigint, wording string, reason_id bigint, filed_at timestamp_ntz",
}

# Deduplication key for the change log: rows that match on these columns are deliveries of the same change.
CHANGE_COLUMNS = "id pipeline_id status_id updated_at updated_at_dt created_at_dt name custom_fields".split()


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one of the CRM tables with its declared schema."""
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX) + name)
        return df.to(
            StructType.fromDDL(
                SCHEMAS[name] + ", change_date date" * ("change_date" in df.columns)
            )
        )
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several CRM tables in the given order."""
    return [read_table(spark, source, name) for name in names]


def get_landing_table(spark: SparkSession, landing_dir: str, log_name: str) -> Table:
    """Return the landing table that stores a raw log, partitioned by `change_date`."""
    return Table(
        spark,
        f"{landing_dir}/{log_name}",
        f"{SCHEMAS[log_name]}, change_date date",
        partition_by="change_date",
    )


def union_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """Union batch or streaming logs, tagging each row with its source log in `log_name`."""
    tagged_dfs = [df.withColumn("log_name", lit(name)) for name, df in logs.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def union_changes_and_transitions(
    changes_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    """Combine the two logs with `union_logs`, tagging rows with their table name."""
    return union_logs(
        {"lead_changes": changes_df, "status_transitions": transitions_df}
    )


@dataclass(frozen=True)
class Crm:
    """Inputs to a funnel snapshot: the unioned change and transition logs, the lead cards and the stage table."""

    logs: DataFrame
    cards: DataFrame
    stages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "Crm":
        """Read the four tables from a source."""
        changes_df, transitions_df, cards_df, stages_df = read_tables(
            spark, source, *LOG_TABLES, "lead_cards", "funnel_stages"
        )
        return cls(
            union_changes_and_transitions(changes_df, transitions_df),
            cards_df,
            stages_df,
        )

    @classmethod
    def read_landed(
        cls,
        spark: SparkSession,
        source: str,
        landing_dir: str,
        dates: Container[date] | None = None,
    ) -> "Crm":
        """Read cards and stages from a source, and logs from their landing tables, optionally limited to `dates`."""
        tables = {log: get_landing_table(spark, landing_dir, log) for log in LOG_TABLES}
        if all(table.progress is None for table in tables.values()):
            raise FileNotFoundError(f"no logs have been landed in {landing_dir}")
        logs_df = union_logs({log: table.read(dates) for log, table in tables.items()})
        return cls(logs_df, *read_tables(spark, source, "lead_cards", "funnel_stages"))

    def where_logged(self, condition: Column) -> "Crm":
        """Return a copy with the logs filtered by `condition`. Cards and stages are unchanged."""
        return replace(self, logs=self.logs.filter(condition))
