"""Erase customers, identified by phone number, from the stored logs, lead cards and snapshot."""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    flatten,
    isnotnull,
    lit,
    regexp_replace,
    when,
)

from funnelworks.functions.custom_fields import (
    PHONES_FIELD_ID,
    compact_fields,
    parse_field_entries,
    filter_fields,
)
from funnelworks.functions.text import parse_bigint
from funnelworks.functions.times import monday_of
from funnelworks.operators.joins import broadcast_if_small
from funnelworks.plans.loads.landing import ingest_new_rows
from funnelworks.plans.snapshot.movements import SnapshotScope
from funnelworks.plans.snapshot.rows import snapshot_rows
from funnelworks.plans.snapshot.store import (
    replace_weeks,
    get_snapshot_table,
    with_changed_flag,
)
from funnelworks.sources.crm import (
    LOG_TABLES,
    SCHEMAS,
    Crm,
    get_landing_table,
    union_logs,
)
from funnelworks.sources.folders import materialise, scratch_folder
from funnelworks.sources.sizing import tasks_sized_for
from funnelworks.sources.table import Table


class IncompleteErasureError(Exception):
    """Rows were deleted from every table but remain in `folders` written by earlier jobs, which must be removed."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "remove these replaced folders to finish the erasure:\n"
            + "\n".join(folders)
        )
        self.folders = folders


class CustomerStore:
    """The four tables in a folder that contain customer data: both logs, the lead cards and one funnel's snapshot."""

    def __init__(self, spark: SparkSession, folder: str, funnel_id: int):
        self._spark, self._funnel_id = spark, funnel_id
        self.logs = {
            log_name: get_landing_table(spark, folder, log_name)
            for log_name in LOG_TABLES
        }
        self.cards = Table(spark, f"{folder}/lead_cards", SCHEMAS["lead_cards"])
        self.snapshot = get_snapshot_table(spark, f"{folder}/snapshot")
        self.tables = self.logs | {"lead_cards": self.cards, "snapshot": self.snapshot}
        self._pending = Table(spark, f"{folder}/pending_erasures", "id string")

    def fill(self, crm: Crm) -> None:
        """Populate uninitialised tables from `crm`. Existing tables are skipped so that erased rows aren't restored."""
        for log_name, table in self.logs.items():
            if table.progress is None:
                columns = [name for name in table.schema.names if name != "change_date"]
                ingest_new_rows(
                    table, crm.logs.filter(col("log_name") == log_name).select(columns)
                )
        if self.cards.progress is None:
            self.cards.replace(crm.cards, progress={})
        if self.snapshot.progress is None:
            with scratch_folder(self._spark):
                self.snapshot.replace(
                    snapshot_rows(crm, SnapshotScope(self._funnel_id)), progress={}
                )

    def row_counts(self) -> DataFrame:
        """Return the row count of each table as `table_name` and `n_rows`."""
        counts = [
            table.read().agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
            for name, table in self.tables.items()
        ]
        return reduce(DataFrame.union, counts)

    def erase(self, phones: Iterable[str], stages: DataFrame) -> None:
        """Delete log rows matching `phones`, along with all rows and cards of their leads, and update the snapshot.

        Lead ids are persisted first, because deleting from one log loses the matches needed for the other. Rerun an
        interrupted erasure to complete it. Only the affected date and week partitions are rewritten, and only the
        affected leads are recomputed in the snapshot. Replaced folders are deleted; `IncompleteErasureError` lists any
        that this process may not delete because it didn't write them.
        """
        matches_phone = has_phone(phones)
        logs = {log_name: table.read() for log_name, table in self.logs.items()}
        all_logs = union_logs(logs)
        self._pending.append(
            all_logs.filter(matches_phone).filter("id <> ''").select("id").distinct()
        )
        pending_ids = self._pending.read()
        # A retry may record a lead id twice, but the join then duplicates only rows that are being deleted.
        erased_ids = broadcast_if_small(
            pending_ids.withColumnRenamed("id", "erased_id")
        )
        # All matching ids are now recorded, so custom fields are parsed again only for rows without an id.
        is_erased = when(col("id") != "", isnotnull("erased_id")).otherwise(
            matches_phone
        )

        def join_erased_ids(df: DataFrame) -> DataFrame:
            return df.join(erased_ids, expr("CAST(id AS string) = erased_id"), "left")

        remaining_cards = join_erased_ids(self.cards.read()).filter("erased_id IS NULL")
        # A retained lead, such as '007', may have taken its name from an erased lead's card.
        affected_snapshot = join_erased_ids(
            self.snapshot.read().withColumnRenamed("lead_id", "id")
        ).filter("erased_id IS NOT NULL")
        with scratch_folder(self._spark):
            # A single scan of the logs yields both the dates to rewrite and the rows needed to recompute the snapshot.
            affected_logs = join_erased_ids(
                with_changed_flag(all_logs, parse_bigint("id"), pending_ids).filter(
                    "changed"
                )
            )
            with tasks_sized_for(all_logs):
                affected_logs = materialise(
                    _redact_erased_rows(
                        affected_logs.select(
                            *all_logs.columns, is_erased.alias("erased")
                        )
                    )
                )
            partitions = (
                affected_logs.filter("erased")
                .select("log_name", "change_date")
                .distinct()
                .collect()
            )
            dates_by_log = {
                log_name: {day for name, day in partitions if name == log_name}
                for log_name in logs
            }
            if weeks := _collect_distinct_dates(affected_snapshot, "dt") | {
                monday_of(day) for _, day in partitions
            }:
                remaining_crm = Crm(
                    affected_logs.filter("NOT erased"), remaining_cards, stages
                )
                with tasks_sized_for(self.snapshot.read(weeks)):
                    replace_weeks(
                        self.snapshot,
                        remaining_crm,
                        SnapshotScope(self._funnel_id, weeks),
                        leads=pending_ids,
                    )
        self.cards.replace(remaining_cards)
        with tasks_sized_for(all_logs):
            for log_name, table in self.logs.items():
                partition_rows = logs[log_name].filter(
                    col("change_date").isin(dates_by_log[log_name])
                )
                table.replace(
                    join_erased_ids(partition_rows).filter(~is_erased),
                    dates_by_log[log_name],
                    divided=True,
                )
        self._pending.replace(pending_ids.limit(0))
        if undeleted_folders := [
            folder
            for table in (*self.tables.values(), self._pending)
            for folder in table.clear_retired()
        ]:
            raise IncompleteErasureError(undeleted_folders)


def has_phone(phones: Iterable[str]) -> Column:
    """Return whether a row's custom fields are parseable and contain any of `phones`, comparing ASCII digits only."""
    normalized_phones = sorted({re.sub("[^0-9]", "", phone) for phone in phones} - {""})
    values = flatten(
        parse_field_entries(filter_fields(compact_fields(), PHONES_FIELD_ID))["values"]
    )
    return exists(
        values,
        lambda item: regexp_replace(item["value"], "[^0-9]", "").isin(
            normalized_phones
        ),
    ).eqNullSafe(True)


def _redact_erased_rows(df: DataFrame) -> DataFrame:
    """Null out the payload of `erased` rows, keeping log name and date, so no intermediate file holds their data."""
    payload_columns = df.drop("log_name", "change_date", "erased").columns
    return df.withColumns(
        {name: when(~col("erased"), col(name)) for name in payload_columns}
    )


def _collect_distinct_dates(df: DataFrame, column: str) -> set:
    return {day for (day,) in df.select(column).distinct().collect()}
