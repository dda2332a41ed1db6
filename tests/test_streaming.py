"""Tests for streaming tables under restarts, crashes, and late or out-of-order data."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from funnelworks.catalog import JOBS
from funnelworks.definitions import definition
from funnelworks.sources.crm import LOG_TABLES, read_table
from funnelworks.sources.folders import Folder
from funnelworks.streaming import jobs, lead_progress, live_table
from funnelworks.streaming.edit_sessions import EditSessions
from funnelworks.streaming.feeds import run_stream
from funnelworks.streaming.hourly_entries import HourlyEntries
from tests.messy_data import generate_messy_tables
from tests.support import (
    STAGES,
    assert_matches_sql_definition,
    assert_tables_equal,
    make_timestamp,
    make_card,
    make_log_row,
    collect_sorted_rows,
    run_sql,
    write_source,
    write_table,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


class IncrementalSource:
    """Test source that adds one file to each log folder per delivery and restarts the job each time."""

    def __init__(self, spark, folder, job, cards=(), stages=STAGES):
        self.spark = spark
        self.job = job
        self.numbers = count()
        self.source = folder / "landing"
        self.target = str(folder / "target")
        write_table(self.source / "lead_cards.parquet", "lead_cards", list(cards))
        write_table(self.source / "funnel_stages.parquet", "funnel_stages", stages)

    def deliver(self, **logs):
        """Write the rows to the landing folder, run the job and return its result."""
        file_index = next(self.numbers)
        for log in LOG_TABLES:
            write_table(
                self.source / f"{log}.parquet" / f"{file_index}.parquet",
                log,
                logs.get(log, []),
            )
        return self.job(self.spark, str(self.source), target=self.target, batches=1)

    def stages(self):
        return read_table(self.spark, str(self.source), "funnel_stages")


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unaffected_by_restarts_redelivery_compaction_and_arrival_order(
    spark, tmp_path, monkeypatch, name
):
    for module in (live_table, lead_progress):
        monkeypatch.setattr(module, "MAX_FOLDERS", 2)
    tables = generate_messy_tables(seed=2, n_rows=600)
    source = IncrementalSource(
        spark, tmp_path, JOBS[name], tables["lead_cards"], tables["funnel_stages"]
    )
    batch_filters = [
        lambda n, row: n % 2 == 0 and row["updated_at_dt"] >= make_timestamp(0),
        lambda n, row: n % 3 == 0 or row["updated_at_dt"] < make_timestamp(0),
        lambda n, row: make_timestamp(0) <= row["updated_at_dt"] < make_timestamp(14),
        lambda n, row: row["updated_at_dt"] >= make_timestamp(14),
    ]
    for is_in_batch in batch_filters:
        result_df = source.deliver(
            **{
                log: [row for n, row in enumerate(tables[log]) if is_in_batch(n, row)]
                for log in LOG_TABLES
            }
        )

    expected = run_sql(write_source(tmp_path / "whole", **tables), definition(name))
    if name == "stream_change_dedup":
        # With out-of-order input, deduplication may not keep the row with the earliest ts_captured.
        result_df = result_df.drop("ts_captured")
        expected = expected.drop_columns("ts_captured")
    assert_tables_equal(result_df, expected)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_mid_batch_crashes_cause_no_data_loss_or_duplicates(
    spark, messy_source, tmp_path, monkeypatch, name
):
    original_publish = Folder.publish_text

    def publish_and_crash(folder, *args):
        original_publish(folder, *args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_and_crash)
        for _ in range(2):
            with pytest.raises(Exception, match="power cut"):
                JOBS[name](spark, messy_source, target=str(tmp_path))
    assert_matches_sql_definition(
        JOBS[name](spark, messy_source, target=str(tmp_path)), name, messy_source
    )


@pytest.mark.parametrize(
    "files",
    [["lead_changes.parquet"], [f"lead_changes.parquet/{n}.parquet" for n in range(6)]],
)
def test_file_and_folder_sources_are_streamed_in_multiple_batches(
    spark, tmp_path, files
):
    rows = [make_log_row(str(day), "1", make_timestamp(day)) for day in range(12)]
    for file_index, file in enumerate(files):
        write_table(tmp_path / file, "lead_changes", rows[file_index :: len(files)])
    table = EditSessions(spark, str(tmp_path / "target"), max_gap=1800)
    two_file_batch_bytes = int(2.5 * (tmp_path / files[0]).stat().st_size)
    assert run_stream(
        spark, str(tmp_path), table, n_batches=3, batch_bytes=two_file_batch_bytes
    ).count() == len(rows)
    assert collect_sorted_rows(table.journal.read().select("batch_id").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_late_stage_regression_retracts_snapshot_rows_for_its_week_only(
    spark, tmp_path
):
    source = IncrementalSource(spark, tmp_path, jobs.stream_funnel_snapshot)
    before_df = source.deliver(
        lead_changes=[
            make_log_row("1", "2", make_timestamp(1)),
            make_log_row("2", "1", make_timestamp(8), created_at_dt=make_timestamp(8)),
        ]
    )
    after_df = source.deliver(
        lead_changes=[
            make_log_row("1", "1", make_timestamp(2), ts_captured=make_timestamp(40))
        ]
    )
    assert collect_sorted_rows(before_df, "lead_id", "voronka") == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(after_df, "lead_id", "voronka") == [(1, 1), (2, 1)]
    (added_file,) = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert "dt=2024-01-08" in added_file


def test_snapshot_batch_is_scanned_once_and_joined_only_to_earlier_rows(
    spark, tmp_path, write_plans
):
    source = IncrementalSource(spark, tmp_path, jobs.stream_funnel_snapshot)
    for status, n_lookups in [("2", 0), ("1", 2)]:
        write_plans.clear()
        source.deliver(lead_changes=[make_log_row("1", status, make_timestamp(1))])
        assert sum(plan.count("Scan ExistingRDD") for _, plan in write_plans) == 1
        assert sum("wanted_lead_id" in plan for _, plan in write_plans) == n_lookups


def test_leads_with_colliding_or_non_numeric_ids_keep_snapshot_rows_across_batches(
    spark, tmp_path
):
    cards = 2 * [make_card(7, None, None)]
    first_batch = [
        make_log_row(lead_id, "3", make_timestamp(1))
        for lead_id in ("7", "007", "tmp", "", None)
    ]
    first_batch.append(
        make_log_row("8", "143", make_timestamp(1), name=None, custom_fields=None)
    )
    second_batch = 2 * [
        make_log_row("7", "1", make_timestamp(2)),
        make_log_row(None, "2", make_timestamp(2)),
        first_batch[-1],
    ]
    source = IncrementalSource(spark, tmp_path, jobs.stream_funnel_snapshot, cards)
    for rows in (first_batch, [], second_batch):
        result_df = source.deliver(lead_changes=rows)
    full_source = write_source(
        tmp_path / "whole", lead_changes=first_batch + second_batch, lead_cards=cards
    )
    assert_matches_sql_definition(result_df, "stream_funnel_snapshot", full_source)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_late_row_has_bounded_write_amplification(spark, tmp_path, name):
    def list_target_files():
        return set((tmp_path / "target").rglob("*.parquet"))

    history = [
        make_log_row(
            str(lead_id),
            "2",
            make_timestamp(day, 3600 * (lead_id % 24)),
            old_status_id="1",
        )
        for lead_id in range(100)
        for day in range(0, 80, 8)
    ]
    late_rows = [
        make_log_row(
            "7",
            "3",
            make_timestamp(1),
            old_status_id="2",
            ts_captured=make_timestamp(99),
        )
    ]
    source = IncrementalSource(spark, tmp_path, JOBS[name])
    source.deliver(lead_changes=history, status_transitions=history)
    files_before = list_target_files()
    source.deliver(lead_changes=late_rows, status_transitions=late_rows)
    assert files_before < list_target_files()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_target_files() - files_before
        )
        <= 6
    )


def test_rows_added_to_single_file_are_ingested_by_next_run(spark, tmp_path):
    rows = [
        make_log_row("1", "1", make_timestamp(5)),
        make_log_row("2", "1", make_timestamp(0)),
    ]
    for n_rows in (1, 2, 2):
        source = write_source(tmp_path / "source", lead_changes=rows[:n_rows])
        assert (
            jobs.stream_edit_sessions(
                spark, source, target=str(tmp_path / "target")
            ).count()
            == n_rows
        )
    assert (
        EditSessions(spark, str(tmp_path / "target"), max_gap=1800)
        .journal.read()
        .count()
        == 2
    )


def test_only_changed_leads_are_published(spark, tmp_path):
    source = IncrementalSource(spark, tmp_path, jobs.stream_lead_progress)
    source.deliver(
        lead_changes=[
            make_log_row("1", "2", make_timestamp(2)),
            make_log_row("2", "1", make_timestamp(2)),
        ]
    )
    result_df = source.deliver(lead_changes=[make_log_row("1", "3", make_timestamp(1))])
    assert collect_sorted_rows(result_df, "id", "status_id", "furthest_position") == [
        ("1", "2", 3),
        ("2", "1", 1),
    ]
    updates_df = lead_progress.LeadProgress(
        spark, source.target, source.stages()
    ).updates.read()
    assert collect_sorted_rows(updates_df, "batch_id", "id") == [
        (0, "1"),
        (0, "2"),
        (1, "1"),
    ]


def test_entry_is_routed_to_late_table_only_if_all_deliveries_are_late(spark, tmp_path):
    source = IncrementalSource(spark, tmp_path, jobs.stream_hourly_stage_entries)
    source.deliver(
        status_transitions=[
            make_log_row("1", "2", make_timestamp(0), ts_captured=make_timestamp(1))
        ]
    )
    result_df = source.deliver(
        status_transitions=[
            make_log_row(
                lead_id, "2", make_timestamp(0), ts_captured=make_timestamp(1, 1)
            )
            for lead_id in "122"
        ]
    )
    assert collect_sorted_rows(result_df, "hour_start", "n_on_time", "n_late") == [
        (make_timestamp(0), 1, 1)
    ]
    assert collect_sorted_rows(
        HourlyEntries(spark, source.target, source.stages(), 86_400).late.read(), "id"
    ) == [("2",)]


def test_late_change_merges_sessions_across_week_boundary(spark, tmp_path):
    source = IncrementalSource(spark, tmp_path, jobs.stream_edit_sessions)
    assert (
        source.deliver(
            lead_changes=[
                make_log_row("1", "1", make_timestamp(0, -1800)),
                make_log_row("1", "1", make_timestamp(0, 1800)),
            ]
        ).count()
        == 2
    )
    merged_df = source.deliver(
        lead_changes=[
            make_log_row("1", "2", make_timestamp(0)),
            make_log_row("1", "1", make_timestamp(0, 1800)),
        ]
    )
    assert collect_sorted_rows(merged_df) == [
        ("1", make_timestamp(0, -1800), make_timestamp(0, 1800), 3, 2)
    ]


def test_idle_alert_is_raised_closed_and_retracted(spark, tmp_path):
    source = IncrementalSource(spark, tmp_path, jobs.stream_idle_alerts)

    def deliver_and_collect_alerts(*changes):
        return collect_sorted_rows(source.deliver(lead_changes=list(changes)))

    assert (
        deliver_and_collect_alerts(
            make_log_row("1", "1", make_timestamp(0)),
            make_log_row("2", "142", make_timestamp(7)),
        )
        == []
    )
    assert deliver_and_collect_alerts(
        make_log_row("2", "142", make_timestamp(7, 1))
    ) == [("1", make_timestamp(0), make_timestamp(7), None)]
    assert deliver_and_collect_alerts(make_log_row("1", "143", make_timestamp(14))) == [
        ("1", make_timestamp(0), make_timestamp(7), make_timestamp(14))
    ]
    assert deliver_and_collect_alerts(make_log_row("1", "2", make_timestamp(7))) == []
