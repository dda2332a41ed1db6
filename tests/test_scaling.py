"""Tests for query plan properties that affect performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from funnelworks.catalog import JOBS
from funnelworks.operators import joins
from funnelworks.operators.timelines import runs, with_neighbours
from funnelworks.plans.snapshot.movements import (
    SnapshotScope,
    select_candidates_in_scope,
    build_movements,
)
from funnelworks.plans.snapshot.rows import snapshot_rows, snapshot_tally
from funnelworks.sources.crm import Crm
from funnelworks.sources.folders import materialise
from tests.support import (
    assert_matches_sql_definition,
    make_timestamp,
    make_card,
    configured,
    make_log_row,
    collect_sorted_rows,
    write_source,
)

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.split(".")[-2] in ("audits", "reports")
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_plan(monkeypatch):
    """Disable materialisation so the snapshot plan keeps its full lineage, including the log scans."""
    monkeypatch.setattr("funnelworks.plans.snapshot.cards.materialise", lambda df: df)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, messy_source, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas",
        plan_of(JOBS[name](spark, messy_source)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "new_lead_stages",
        "latest_transitions",
        "weekly_stage_conversion",
        "tag_rule_impact",
    ],
)
def test_custom_fields_column_is_pruned_when_unused(
    spark, messy_source, plan_of, one_plan, name
):
    read_schemas = re.findall(
        "ReadSchema: .*", plan_of(JOBS[name](spark, messy_source))
    )
    assert read_schemas and not any(
        "custom_fields" in schema for schema in read_schemas
    )


def test_snapshot_scans_each_log_once_with_funnel_filter_pushdown(
    spark, messy_source, plan_of, monkeypatch
):
    captured_dfs = []

    def materialise_spy(df):
        captured_dfs.append(df)
        return materialise(df)

    monkeypatch.setattr("funnelworks.plans.snapshot.cards.materialise", materialise_spy)
    captured_dfs.append(snapshot_rows(Crm.read(spark, messy_source), SnapshotScope()))
    plan = "".join(map(plan_of, captured_dfs))
    assert (
        plan.count("lead_changes.parquet"),
        plan.count("status_transitions.parquet"),
    ) == (1, 1)
    assert plan.count("EqualTo(pipeline_id,2289430)") == 2


@pytest.mark.parametrize(
    ("n_rows", "join"), [(100, "BroadcastHashJoin"), (100_000_000, "SortMergeJoin")]
)
def test_lookup_tables_are_broadcast_only_when_small(spark, plan_of, n_rows, join):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert join in plan_of(
            spark.range(10).join(joins.broadcast_if_small(spark.range(n_rows)), "id")
        )


def test_skew_join_does_not_shuffle_hot_key_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    skewed_df = spark.range(9_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, id % 100, -1) AS k"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.skew_join(
            skewed_df, skewed_df.groupBy("k").count(), "k", "count"
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            skewed_df.join(skewed_df.groupBy("k").count(), "k")
        )
        partition_ids = {
            row.task
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
            if row.k == -1
        }
    assert len(partition_ids) == 8


@pytest.mark.parametrize(
    "name", ["lead_trace_sample", "top_lead_paths", "refusal_reason_ranking"]
)
def test_top_n_limit_is_applied_before_and_after_shuffle(
    spark, messy_source, plan_of, name
):
    assert (
        len(
            re.findall(r"\) WindowGroupLimit", plan_of(JOBS[name](spark, messy_source)))
        )
        == 2
    )


@pytest.mark.parametrize(
    ("operator", "columns"),
    [(with_neighbours, (["k"], "t", ["v"])), (runs, ("k", "t", "v"))],
)
def test_hot_key_is_spread_across_partitions(spark, operator, columns):
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, int(id)) AS t"
    events_df = spark.range(20_000).selectExpr(
        "'busy' AS k", timestamp_expr, "id % 2 AS v"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            operator(events_df, *columns)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    rows_per_partition = Counter(row.task for row in rows)
    assert max(rows_per_partition.values()) < 0.25 * rows_per_partition.total()


@pytest.mark.parametrize(
    ("build", "n_joins"), [(snapshot_rows, 2), (snapshot_tally, 1)]
)
def test_card_joins_use_aqe_skew_join_for_lead_with_many_losses(
    spark, tmp_path, plan_of, build, n_joins
):
    losses = [
        make_log_row(
            str(n if n % 20 == 0 else 1), "143", make_timestamp(1), name=f"title {n}"
        )
        for n in range(20_000)
    ]
    source = write_source(
        tmp_path,
        lead_changes=losses,
        lead_cards=[make_card(lead_id, str(lead_id)) for lead_id in range(20_000)],
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, skew_join_conf):
        result_df = build(Crm.read(spark, source), SnapshotScope())
        assert len(result_df.collect()) == len(losses)
        assert (
            len(re.findall(r"\) SortMergeJoin\(skew=true\)", plan_of(result_df)))
            == n_joins
        )


def test_salting_leads_with_many_cards_does_not_change_snapshot(
    spark, messy_source, monkeypatch
):
    monkeypatch.setattr("funnelworks.plans.snapshot.cards.CARDS_PER_SALT", 1)
    assert_matches_sql_definition(
        snapshot_rows(Crm.read(spark, messy_source), SnapshotScope()),
        "snapshot_backfill",
        messy_source,
    )


def test_disabling_broadcast_joins_does_not_change_snapshot(
    spark, messy_source, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql_definition(
            JOBS["snapshot_all_funnels"](spark, messy_source),
            "snapshot_all_funnels",
            messy_source,
        )


def test_duplicate_card_fanout_is_spread_across_partitions(spark, tmp_path):
    source = write_source(
        tmp_path,
        lead_changes=[make_log_row("1", "143", make_timestamp(1))],
        lead_cards=[make_card(1)] * 1_500,
    )
    snapshot_df = snapshot_rows(Crm.read(spark, source), SnapshotScope())
    rows_per_partition = [
        n_rows
        for _, n_rows in snapshot_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 1_500**2 and max(
        rows_per_partition
    ) < 0.25 * sum(rows_per_partition)


def test_new_lead_stages_joins_cards_once(spark, messy_source, plan_of):
    plan = plan_of(JOBS["new_lead_stages"](spark, messy_source))
    assert len(re.findall(r"Left keys \[\d\]: \[card_key#\w+, salt", plan)) == 1


def test_build_movements_avoids_sort_aggregate(spark, messy_source, plan_of):
    crm = Crm.read(spark, messy_source)
    assert "SortAggregate" not in plan_of(
        build_movements(
            select_candidates_in_scope(crm.logs, crm.stages, SnapshotScope()),
            crm.stages,
        )
    )


def test_count_reports_avoid_card_join_fanout(spark, tmp_path):
    cards = [make_card(1, f"name {n}", f"tag {n}") for n in range(100_000)]
    source = write_source(
        tmp_path,
        lead_changes=[make_log_row("1", "143", make_timestamp(1))],
        lead_cards=cards,
    )
    assert collect_sorted_rows(
        JOBS["snapshot_double_counts"](spark, source), "n_rows"
    ) == [(100_000**2,)]
