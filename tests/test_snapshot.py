"""Tests for snapshot business rules (against hand-computed results) and write modes."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, to_date, when

from funnelworks.functions.tags import TagRule
from funnelworks.plans.snapshot import jobs
from funnelworks.plans.snapshot.movements import SnapshotScope
from funnelworks.plans.snapshot.rows import (
    LOST_STATUS_NAME,
    snapshot_rows,
    snapshot_tally,
)
from funnelworks.plans.snapshot.store import backfill, replace_weeks, get_snapshot_table
from funnelworks.sources.crm import LOG_TABLES, Crm, read_table
from tests.support import (
    BOTH_TAGS,
    assert_matches_sql_definition,
    assert_tables_equal,
    make_timestamp,
    make_card,
    make_custom_fields,
    make_log_row,
    collect_sorted_rows,
    write_source,
)

WEEK = date(2024, 1, 8)


@pytest.fixture
def snapshot(spark, tmp_path):
    """Return a function that builds the reporting week's snapshot from the given source tables."""
    return lambda **tables: snapshot_rows(
        Crm.read(spark, write_source(tmp_path, **tables)), SnapshotScope(weeks=[WEEK])
    )


def make_transition(lead_id, old_status, status, updated_at, **columns):
    """Build a status transition row for a lead created before the reporting week."""
    return make_log_row(
        lead_id,
        status,
        updated_at,
        old_status_id=old_status,
        created_at_dt=make_timestamp(seconds=-1),
        **columns,
    )


def test_new_lead_counts_for_every_stage_up_to_its_latest(snapshot):
    changes = [
        make_log_row("1", "3", make_timestamp(1)),
        make_log_row("2", "3", make_timestamp(1)),
        make_log_row("2", "1", make_timestamp(2)),
    ]
    assert collect_sorted_rows(
        snapshot(lead_changes=changes),
        "lead_id",
        "voronka",
        "old_status_id",
        "type_funnel",
        "dt",
    ) == [
        (1, 1, "3", "down_funnel", WEEK),
        (1, 2, "3", "down_funnel", WEEK),
        (1, 3, "3", "down_funnel", WEEK),
        (2, 1, "1", "down_funnel", WEEK),
    ]


def test_timestamp_ties_are_broken_by_highest_stage(snapshot):
    changes = [
        make_log_row("1", status, make_timestamp(1)) for status in ("1", "2", "1")
    ]
    assert collect_sorted_rows(snapshot(lead_changes=changes), "voronka") == [
        (1,),
        (2,),
    ]


def test_week_runs_from_monday_midnight_through_sunday(snapshot):
    timestamps = [
        make_timestamp(0, -1),
        make_timestamp(0),
        make_timestamp(7, -1),
        make_timestamp(7),
    ]
    changes = [
        make_log_row(str(lead_id), "1", timestamp, created_at_dt=timestamp)
        for lead_id, timestamp in enumerate(timestamps)
    ]
    assert collect_sorted_rows(snapshot(lead_changes=changes), "lead_id") == [
        (1,),
        (2,),
    ]


def test_lead_lost_in_first_week_has_stage_rows_and_loss_row_with_reason(snapshot):
    payload = make_custom_fields(
        (501, "web"), (502, "north"), (503, "10"), (504, "too dear")
    )
    changes = [
        make_log_row("1", "1", make_timestamp(1), custom_fields=payload),
        make_log_row("1", "143", make_timestamp(2), custom_fields=payload),
    ]
    snapshot_df = snapshot(lead_changes=changes)
    assert collect_sorted_rows(
        snapshot_df, "voronka", "status_name", "upd", "custom_fields", "reson_refuse"
    ) == [
        (1, "stage 1", make_timestamp(1), "", ""),
        (143, LOST_STATUS_NAME, make_timestamp(2), payload, "too dear"),
    ]


def test_existing_lead_counts_only_for_newly_reached_stages(snapshot):
    advanced = make_transition("1", "1", "3", make_timestamp(1))
    regressed = make_transition("2", "3", "2", make_timestamp(1))
    reopened = make_transition("3", "143", "2", make_timestamp(1))
    from_null_status = make_transition("4", None, "1", make_timestamp(1))
    to_unknown_status = make_transition("5", "1", "99", make_timestamp(1))
    snapshot_df = snapshot(
        status_transitions=[
            advanced,
            regressed,
            reopened,
            from_null_status,
            to_unknown_status,
        ]
    )
    assert collect_sorted_rows(snapshot_df, "lead_id", "voronka") == [
        (1, 2),
        (1, 3),
        (3, 1),
        (3, 2),
        (4, 1),
    ]
    assert set(collect_sorted_rows(snapshot_df, "type_funnel")) == {("up_funnel",)}


def test_existing_lead_counts_once_per_previous_stage(snapshot):
    transitions = [
        make_transition("1", "1", "142", make_timestamp(1)),
        make_transition("1", "2", "3", make_timestamp(2)),
        make_transition("1", "1", "3", make_timestamp(3)),
    ]
    assert collect_sorted_rows(
        snapshot(status_transitions=transitions), "old_status_id", "voronka"
    ) == [("1", 2), ("1", 3), ("2", 3)]


def test_lead_is_excluded_only_with_both_website_tags(snapshot):
    cards = [
        make_card(1, tags=BOTH_TAGS),
        make_card(2, tags="Лендинг"),
        make_card(3, name=None, tags=None),
    ]
    snapshot_df = snapshot(
        lead_changes=[
            make_log_row(lead_id, "1", make_timestamp(1))
            for lead_id in ("1", "2", "3", "4", "x")
        ],
        lead_cards=cards,
    )
    expected = [(None, "", ""), (2, "card", "Лендинг"), (3, "", ""), (4, "", "")]
    assert collect_sorted_rows(snapshot_df, "lead_id", "name_lead", "tags") == expected


def test_loss_row_is_repeated_for_every_card_pair(snapshot):
    snapshot_df = snapshot(
        lead_changes=[make_log_row("1", "143", make_timestamp(1))] * 2,
        lead_cards=[make_card(1, "a", "x"), make_card(1, "b", "y")],
    )
    assert collect_sorted_rows(snapshot_df, "name_lead", "tags") == [
        ("a", "x"),
        ("a", "y"),
        ("b", "x"),
        ("b", "y"),
    ]


def test_card_in_another_funnel_joins_to_new_leads_only(snapshot):
    snapshot_df = snapshot(
        lead_changes=[make_log_row("1", "1", make_timestamp(1))],
        status_transitions=[make_transition("2", "1", "2", make_timestamp(1))],
        lead_cards=[
            make_card(1, "moved", "x", funnel=5),
            make_card(2, "moved", "x", funnel=5),
        ],
    )
    assert collect_sorted_rows(snapshot_df, "lead_id", "name_lead", "tags") == [
        (1, "moved", "x"),
        (2, "", ""),
    ]


def test_card_join_key_is_numeric_for_stages_and_string_for_losses(snapshot):
    changes = [
        make_log_row(lead_id, status, make_timestamp(1))
        for lead_id in ("007", "-3")
        for status in ("1", "143")
    ]
    snapshot_df = snapshot(
        lead_changes=changes, lead_cards=[make_card(7, "seven"), make_card(-3, "minus")]
    )
    expected = [(None, 1, ""), (None, 143, "minus"), (7, 1, "seven"), (7, 143, "")]
    assert (
        collect_sorted_rows(snapshot_df, "lead_id", "voronka", "name_lead") == expected
    )


@pytest.mark.parametrize("rule", TagRule)
def test_snapshot_tally_matches_snapshot_row_counts(spark, messy_source, rule):
    crm = Crm.read(spark, messy_source)
    scope = SnapshotScope(tag_rule=rule)
    group_keys = [
        "dt",
        "type_funnel",
        "voronka",
        "lead_id",
        "old_status_id",
        "custom_fields",
    ]
    counts_df = (
        snapshot_tally(crm, scope)
        .groupBy(group_keys)
        .agg(F.sum("n_rows").alias("count"))
    )
    assert_tables_equal(
        counts_df, snapshot_rows(crm, scope).groupBy(group_keys).count()
    )


def test_invalid_run_date_is_rejected_before_writing(spark, messy_source, tmp_path):
    with pytest.raises(ValueError, match="run date"):
        jobs.weekly_funnel_snapshot(
            spark, messy_source, run_date="2023-11-31", target=str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_second_run_appends_and_preserves_existing_files(spark, messy_source, tmp_path):
    first_run_df = jobs.weekly_funnel_snapshot(
        spark, messy_source, target=str(tmp_path)
    )
    second_run_df = jobs.weekly_funnel_snapshot(
        spark, messy_source, run_date="2024-1-21", target=str(tmp_path)
    )
    assert_tables_equal(second_run_df, first_run_df.union(first_run_df))
    assert set(first_run_df.inputFiles()) < set(second_run_df.inputFiles())


def test_week_replace_is_idempotent_and_clears_week_on_empty_input(
    spark, messy_source, tmp_path
):
    target = str(tmp_path / "table")
    first_run_df = jobs.snapshot_week_replace(spark, messy_source, target=target)
    assert_tables_equal(
        jobs.snapshot_week_replace(spark, messy_source, target=target), first_run_df
    )
    cleared_df = jobs.snapshot_week_replace(
        spark, write_source(tmp_path / "empty"), target=target
    )
    assert_tables_equal(cleared_df, first_run_df.filter(col("dt") != WEEK))


@pytest.mark.parametrize(
    "rerun", [jobs.snapshot_week_rerun, jobs.snapshot_week_replace]
)
def test_rerunning_one_funnel_preserves_other_funnels(
    spark, messy_source, tmp_path, rerun
):
    target = str(tmp_path / "table")
    other_funnels_df = jobs.snapshot_all_funnels(
        spark, messy_source, target=target
    ).filter("pipeline_id <> 2289430")
    assert other_funnels_df.count() > 0
    assert_tables_equal(
        rerun(spark, write_source(tmp_path / "empty"), target=target), other_funnels_df
    )


def test_backfills_of_two_funnels_share_a_table(spark, messy_source, tmp_path):
    first_funnel_df = jobs.snapshot_backfill(spark, messy_source, target=str(tmp_path))
    both_funnels_df = jobs.snapshot_backfill(
        spark, messy_source, funnel_id=987, target=str(tmp_path)
    )
    assert_tables_equal(
        both_funnels_df,
        first_funnel_df.union(
            jobs.snapshot_backfill(spark, messy_source, funnel_id=987)
        ),
    )


def test_source_and_target_accept_catalog_names(spark, messy_source):
    spark.sql("CREATE DATABASE sales")
    for name in (*LOG_TABLES, "lead_cards", "funnel_stages"):
        spark.catalog.createTable(f"sales.{name}", f"{messy_source}/{name}.parquet")
    for job in (jobs.weekly_funnel_snapshot, jobs.snapshot_week_rerun):
        job(spark, "catalog:sales.", target="catalog:sales.snapshot")
        assert_matches_sql_definition(
            spark.sql("SELECT * FROM sales.snapshot"),
            "weekly_funnel_snapshot",
            messy_source,
        )


def inject_failure_from_week(crm, week):
    """Return a copy of `crm` whose log `name` column raises when evaluated for rows from `week` onwards."""
    failing_name_col = when(to_date("updated_at_dt") < week, col("name")).otherwise(
        raise_error("disk gone")
    )
    return replace(crm, logs=crm.logs.withColumn("name", failing_name_col))


def test_failed_rerun_preserves_stored_week(spark, messy_source):
    crm = Crm.read(spark, messy_source)
    table = get_snapshot_table(spark)
    replace_weeks(table, crm, SnapshotScope(weeks=[WEEK]))
    with pytest.raises(Exception, match="disk gone"):
        replace_weeks(
            table, inject_failure_from_week(crm, WEEK), SnapshotScope(weeks=[WEEK])
        )
    assert_matches_sql_definition(table.read(), "weekly_funnel_snapshot", messy_source)


def test_interrupted_backfill_resumes_from_first_missing_week(
    spark, messy_source, tmp_path
):
    crm = Crm.read(spark, messy_source)
    with pytest.raises(Exception, match="disk gone"):
        backfill(
            get_snapshot_table(spark, str(tmp_path)),
            inject_failure_from_week(crm, WEEK),
            SnapshotScope(),
            weeks_per_write=3,
        )

    table = get_snapshot_table(spark, str(tmp_path))
    resumed_weeks = backfill(table, crm, SnapshotScope(), weeks_per_write=3)
    assert resumed_weeks[0] == WEEK
    assert (
        backfill(table, crm, SnapshotScope(), weeks_per_write=3) == resumed_weeks[-1:]
    )
    assert_matches_sql_definition(table.read(), "snapshot_backfill", messy_source)


def test_log_date_partitions_are_pruned_to_reporting_week(
    spark, messy_source, tmp_path
):
    for name in (*LOG_TABLES, "lead_cards", "funnel_stages"):
        df = read_table(spark, messy_source, name)
        path = f"{tmp_path}/{name}.parquet"
        if name in LOG_TABLES:
            df.withColumn("change_date", to_date("updated_at_dt")).write.parquet(
                path, partitionBy="change_date"
            )
            # Deliberately invalid Parquet, so the job fails unless this partition is pruned.
            Path(path, "change_date=2024-01-15", "unreadable.parquet").write_text(
                "made up for the test"
            )
        else:
            df.write.parquet(path)
    assert_matches_sql_definition(
        jobs.weekly_funnel_snapshot(spark, str(tmp_path)),
        "weekly_funnel_snapshot",
        messy_source,
    )
