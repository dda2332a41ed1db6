"""Tests for load job output, including rerun and resume behavior."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from funnelworks.plans.loads import (
    card_merge,
    change_log,
    jobs,
    lead_state,
    transition_export,
)
from funnelworks.plans.snapshot.jobs import weekly_funnel_snapshot
from funnelworks.sources.arrivals import get_changed_period_digests
from funnelworks.sources.crm import SCHEMAS, get_landing_table, read_table, read_tables
from funnelworks.sources.folders import Folder
from funnelworks.sources.table import Table
from tests.support import (
    assert_matches_sql_definition,
    assert_tables_equal,
    make_timestamp,
    make_log_row,
    collect_sorted_rows,
    write_source,
)


def test_change_log_load_deduplicates_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    valid_row = make_log_row("007", "1", make_timestamp(1), name=None)
    invalid_rows = [
        valid_row | {"id": "x", "status_id": ""},
        valid_row | {"updated_at": "5"},
        valid_row | {"created_at_dt": make_timestamp(2)},
    ]
    source = write_source(
        tmp_path / "source",
        lead_changes=[
            valid_row | {"ts_captured": make_timestamp(3)},
            valid_row,
            valid_row,
            *invalid_rows,
            invalid_rows[0],
        ],
    )
    target = str(tmp_path / "target")
    first_report_df = jobs.change_log_validated_load(spark, source, target=target)
    assert_tables_equal(
        jobs.change_log_validated_load(spark, source, target=target), first_report_df
    )

    accepted_table = Table(
        spark, f"{target}/accepted", change_log.ACCEPTED_SCHEMA, "change_date"
    )
    quarantined_df = Table(
        spark, f"{target}/quarantine", change_log.QUARANTINE_SCHEMA
    ).read()
    assert collect_sorted_rows(
        accepted_table.read(), "id", "name", "ts_captured", "deliveries"
    ) == [(7, None, make_timestamp(1), 3)]
    assert accepted_table.partitions() == [make_timestamp(1).date()]
    assert collect_sorted_rows(quarantined_df, "verdict") == [
        ("bad_created",),
        ("bad_epoch",),
        ("bad_id",),
        ("bad_id",),
    ]
    assert (
        quarantined_df.drop("verdict")
        .exceptAll(read_table(spark, source, "lead_changes"))
        .isEmpty()
    )


def test_every_exported_transition_is_loaded_or_quarantined(
    spark, messy_source, tmp_path
):
    typed_df = jobs.transition_export_load(spark, messy_source, target=str(tmp_path))
    quarantined_df = Table(
        spark, f"{tmp_path}/quarantine", transition_export.QUARANTINE_SCHEMA
    ).read()
    assert (
        typed_df.count() + quarantined_df.count()
        == read_table(spark, messy_source, "status_transitions").count()
    )
    assert set(collect_sorted_rows(quarantined_df, "verdict")) == {
        ("bad_id",),
        ("bad_status",),
    }


def test_export_is_parsed_once_without_sort_or_shuffle(
    spark, messy_source, tmp_path, write_plans
):
    original_conf = spark.conf.getAll
    typed_df = jobs.transition_export_load(spark, messy_source, target=str(tmp_path))
    plans = "".join(plan for _, plan in write_plans)
    assert [
        plans.count(operator) for operator in ("FileScan csv", "Sort", "Exchange")
    ] == [1, 0, 0]
    assert_matches_sql_definition(typed_df, "transition_export_load", messy_source)
    assert (
        Table(
            spark, f"{tmp_path}/typed", transition_export.TYPED_SCHEMA
        ).retired_folders()
        == []
    )
    assert spark.conf.getAll == original_conf


def test_export_load_overwrites_both_tables_even_with_empty_output(spark, tmp_path):
    valid_row = make_log_row(
        "007", "1", make_timestamp(1), pipeline_id="x", name=None, custom_fields=""
    )
    invalid_rows = [
        valid_row | {"id": None},
        valid_row | {"status_id": " 1", "old_status_id": "02"},
    ]
    target = str(tmp_path / "target")
    for i, (n_valid, invalid_batch) in enumerate(
        [(2, 2 * invalid_rows), (0, invalid_rows), (1, []), (0, [])]
    ):
        source = write_source(
            tmp_path / f"source{i}",
            status_transitions=n_valid * [valid_row] + invalid_batch,
        )
        typed_df = jobs.transition_export_load(spark, source, target=target)
        assert collect_sorted_rows(
            typed_df, "lead_id", "pipeline_id", "name", "custom_fields"
        ) == n_valid * [(7, None, None, "")]
        quarantined_df = Table(
            spark, f"{target}/quarantine", transition_export.QUARANTINE_SCHEMA
        ).read()
        invalid_source = write_source(
            tmp_path / f"bad{i}", status_transitions=invalid_batch
        )
        assert_tables_equal(
            quarantined_df.drop("broken_line", "verdict"),
            read_table(spark, invalid_source, "status_transitions"),
        )


def test_malformed_lines_are_quarantined_verbatim_and_also_loaded_if_values_are_valid(
    spark, tmp_path
):
    # Synthetic lines: one is valid, and the rest have invalid values or the wrong number of fields.
    header = "\t".join(
        column.split()[0] for column in SCHEMAS["status_transitions"].split(",")
    )
    valid_line = "\t".join(
        [
            "1",
            "2",
            "3",
            "4",
            "5",
            str(make_timestamp(1)),
            str(make_timestamp(0)),
            "name",
            "[]",
            str(make_timestamp(1)),
        ]
    )
    invalid_date_line = valid_line.replace(str(make_timestamp(0)), "soon")
    malformed_lines = [
        f"2{invalid_date_line}",
        "31\t2\t3",
        f"4{valid_line}\textra",
        f"5{invalid_date_line}\textra",
        "61\t2\t3\t4\t5\t\t\\N",
        "71\t2",
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join([header, valid_line, *malformed_lines])
    )
    typed_df = jobs.transition_export_load(
        spark, "unused", export=str(tmp_path / "export.csv"), target=str(tmp_path)
    )
    quarantined_df = Table(
        spark, f"{tmp_path}/quarantine", transition_export.QUARANTINE_SCHEMA
    ).read()
    assert collect_sorted_rows(quarantined_df, "broken_line", "verdict") == [
        (line, "broken_line") for line in malformed_lines
    ]
    assert collect_sorted_rows(typed_df, "lead_id", "ts_captured") == [
        (1, make_timestamp(1)),
        (31, None),
        (41, make_timestamp(1)),
        (61, None),
    ]


def test_state_merge_resumes_from_incomplete_months(spark, messy_source, tmp_path):
    changes_df, stages_df = read_tables(
        spark, messy_source, "lead_changes", "funnel_stages"
    )

    def merge(df):
        return lead_state.merge_by_month(
            Table(spark, str(tmp_path), lead_state.STATE_SCHEMA), df, stages_df
        )

    assert merge(changes_df.filter("ts_captured < TIMESTAMP_NTZ '2024-01-09'")) == [
        "2023-12",
        "2024-01",
    ]
    assert merge(changes_df)[:2] == ["2024-01", "2024-02"]
    assert merge(changes_df) == []
    result_df = jobs.lead_state_upsert(spark, messy_source, target=str(tmp_path))
    assert_matches_sql_definition(result_df, "lead_state_upsert", messy_source)


def test_state_merge_is_order_independent_and_idempotent(
    spark, messy_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(lead_state, "MAX_BATCHES", 4)
    changes_df, stages_df = read_tables(
        spark, messy_source, "lead_changes", "funnel_stages"
    )
    table = Table(spark, str(tmp_path), lead_state.STATE_SCHEMA)
    for bucket in (2, 0, 2, 1):
        lead_state.merge_by_month(
            table,
            changes_df.filter(pmod(F.hash("ts_captured", "name"), 3) == bucket),
            stages_df,
        )
    assert len(table.folders()) <= 4
    assert_matches_sql_definition(
        lead_state.get_current_states(table).drop("sort", "ts_captured"),
        "lead_state_upsert",
        messy_source,
    )


def test_new_batch_with_same_size_and_month_upserts_only_its_leads(spark, tmp_path):
    def upsert(*changes):
        source = write_source(tmp_path / "source", lead_changes=list(changes))
        return collect_sorted_rows(
            jobs.lead_state_upsert(spark, source, target=str(tmp_path / "state")),
            "id",
            "status_id",
        )

    assert upsert(
        make_log_row("1", "1", make_timestamp(0)),
        make_log_row("2", "1", make_timestamp(-20)),
    ) == [("1", "1"), ("2", "1")]
    assert upsert(make_log_row("1", "2", make_timestamp(1))) == [("1", "2"), ("2", "1")]
    latest_batch_path = Table(
        spark, str(tmp_path / "state"), lead_state.STATE_SCHEMA
    ).folders()[-1]
    assert collect_sorted_rows(spark.read.parquet(latest_batch_path), "id") == [("1",)]


def test_failed_rerun_preserves_repaired_cards(
    spark, messy_source, tmp_path, monkeypatch
):
    repaired_df = jobs.lead_card_merge(spark, messy_source, target=str(tmp_path))
    monkeypatch.setattr(
        card_merge,
        "merge_cards",
        lambda cards_df, _: cards_df.filter("raise_error('disk gone') IS NULL"),
    )
    with pytest.raises(Exception, match="disk gone"):
        jobs.lead_card_merge(spark, messy_source, target=str(tmp_path))
    assert_tables_equal(
        Table(spark, str(tmp_path), card_merge.CARD_SCHEMA).read(), repaired_df
    )


def test_incremental_landing_appends_only_new_rows_and_new_duplicates(spark, tmp_path):
    def run_landing(*changes):
        source = write_source(tmp_path / "source", lead_changes=list(changes))
        return jobs.log_landing_by_date(spark, source, target=str(tmp_path / "landed"))

    row = make_log_row("1", "1", make_timestamp(0), name=None)
    late_row = make_log_row("2", "1", make_timestamp(-9), ts_captured=make_timestamp(3))
    initial_df = run_landing(row, late_row)
    assert set(run_landing(late_row, row).inputFiles()) == set(initial_df.inputFiles())
    assert collect_sorted_rows(run_landing(row | {"name": ""}, late_row), "name") == [
        (None,),
        ("",),
        ("lead 2",),
    ]
    updated_df = run_landing(row, row, row | {"name": ""}, late_row)
    assert collect_sorted_rows(updated_df, "id", "change_date") == [
        ("1", make_timestamp(0).date())
    ] * 3 + [("2", make_timestamp(-9).date())]
    assert set(initial_df.inputFiles()) < set(updated_df.inputFiles())


def test_digests_distinguish_rows_without_json_serialization(spark, monkeypatch):
    monkeypatch.delattr(F, "to_json")
    rows = [
        ("ab", None),
        (None, "ab"),
        ("ab", ""),
        ("", "ab"),
        ("a", "b"),
        (None, None),
        ("", None),
        (None, ""),
    ]
    log_df = spark.createDataFrame(rows, "first string, second string")
    unique_date_col = expr(
        "DATE '2024-01-08' + 4 * coalesce(length(first), -1) + coalesce(length(second), -1)"
    )
    assert len(
        set(get_changed_period_digests(log_df, unique_date_col, {}).values())
    ) == len(rows)


def test_digest_format_change_does_not_duplicate_landed_rows(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        lead_changes=[make_log_row("1", "1", make_timestamp(0))] * 2,
    )
    initial_df = jobs.log_landing_by_date(spark, source, target=str(tmp_path))
    table = get_landing_table(spark, str(tmp_path), "lead_changes")
    table.append(table.read().limit(0), progress=dict.fromkeys(table.progress, "2:0"))
    assert_tables_equal(
        jobs.log_landing_by_date(spark, source, target=str(tmp_path)), initial_df
    )


def test_interrupted_landing_resumes_and_weekly_job_prunes_to_seven_partitions(
    spark, messy_source, tmp_path, monkeypatch
):
    original_publish = Folder.publish_text

    def publish_and_crash(folder, *args):
        original_publish(folder, *args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "publish_text", publish_and_crash)
        jobs.log_landing_by_date(
            spark, messy_source, days_per_batch=9, target=str(tmp_path)
        )
    landed_df = jobs.log_landing_by_date(spark, messy_source, target=str(tmp_path))
    assert_matches_sql_definition(landed_df, "log_landing_by_date", messy_source)

    for file in tmp_path.rglob("*.parquet"):
        if not "change_date=2024-01-08" <= file.parent.name <= "change_date=2024-01-14":
            # Corrupt the Parquet file so that the job fails if this partition is not pruned.
            file.write_text("made up for the test")
    weekly_df = weekly_funnel_snapshot(spark, messy_source, landed_logs=str(tmp_path))
    assert_matches_sql_definition(weekly_df, "weekly_funnel_snapshot", messy_source)


def test_card_merge_is_idempotent(spark, messy_source):
    merged_df = jobs.lead_card_merge(spark, messy_source)
    rerun_df = card_merge.merge_cards(
        merged_df, read_table(spark, messy_source, "lead_changes")
    )
    assert_tables_equal(rerun_df, merged_df.withColumn("action", lit("kept")))
