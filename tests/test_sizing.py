"""Tests that partition and file sizes stay reasonable as the input grows."""

import os
import re

import pytest

from funnelworks.catalog import JOBS
from funnelworks.sources import sizing
from funnelworks.sources.table import Table
from tests.support import assert_matches_sql_definition, configured


@pytest.mark.parametrize(
    ("day", "is_shuffled"), [("id DIV 3000", False), ("id % 4", True)]
)
def test_copied_rows_are_shuffled_only_if_not_clustered_by_date(
    spark, tmp_path, write_plans, day, is_shuffled
):
    df = spark.range(12_000, numPartitions=4).selectExpr(
        "id", f"DATE '2024-01-08' + int({day}) AS dt"
    )
    table = Table(spark, str(tmp_path), "id bigint, dt date", "dt")
    table.append(df, copied=True)
    assert ["Exchange" in plan for _, plan in write_plans] == [is_shuffled]
    assert (table.read().count(), len(table.read().inputFiles())) == (12_000, 4)


def test_task_sizing_only_lowers_split_sizes_and_restores_conf_on_exit(spark):
    max_partition_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with configured(spark, {max_partition_key: "1m"}):
        original_conf = spark.conf.getAll
        with pytest.raises(OSError, match="power cut"), sizing.tasks_sized_for(
            spark.createDataFrame([(1,)], "id int")
        ):
            assert [
                int(spark.conf.get(key))
                for key in (max_partition_key, advisory_size_key)
            ] == [2**20, sizing.SPLIT_BYTES]
            assert (
                spark.conf.get("spark.sql.shuffle.partitions")
                == original_conf["spark.sql.shuffle.partitions"]
            )
            raise OSError("power cut")
        assert spark.conf.getAll == original_conf


def test_shuffle_partition_count_scales_with_change_log_size(
    spark, messy_source, write_plans, monkeypatch
):
    monkeypatch.setattr(
        sizing,
        "PARTITION_BYTES",
        os.path.getsize(f"{messy_source}/lead_changes.parquet") / 19.5,
    )
    assert_matches_sql_definition(
        JOBS["change_log_validated_load"](spark, messy_source),
        "change_log_validated_load",
        messy_source,
    )
    [plan] = [plan for path, plan in write_plans if "/accepted/" in path]
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan) == ["20", "20"]


def test_rollup_partition_count_scales_with_log_size(
    spark, messy_source, capsys, monkeypatch
):
    monkeypatch.setattr(
        sizing,
        "PARTITION_BYTES",
        os.path.getsize(f"{messy_source}/lead_changes.parquet") / 10,
    )
    rollup_df = JOBS["snapshot_rollup"](spark, messy_source)
    rollup_df.explain()
    [n_partitions] = re.findall(
        r"\(lead_id#\w+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert int(n_partitions) > 10
    assert_matches_sql_definition(rollup_df, "snapshot_rollup", messy_source)
