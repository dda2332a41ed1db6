"""Stored tables, the shared folder and delimited exports. The broken export lines are made up for the tests."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from funnelworks.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from funnelworks.sources.folders import materialise, scratch_folder, get_shared_root
from funnelworks.sources.named_table import NamedTable
from funnelworks.sources.table import Since, Table
from tests.support import make_timestamp, collect_sorted_rows

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 8)
SCHEMA = "n bigint, dt date"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="dt")
    table.append(frame((1, FIRST), (2, SECOND)), progress="filled")
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), SCHEMA)
    assert (table.read().dtypes, table.read().count(), table.progress) == (
        [("n", "bigint"), ("dt", "date")],
        0,
        None,
    )


def test_rows_and_progress_persist_after_reopening_table(spark, tmp_path, table, frame):
    table.append(frame((2, SECOND)))
    reopened = Table(spark, str(tmp_path), SCHEMA, partition_by="dt")
    assert collect_sorted_rows(reopened.read()) == [
        (1, FIRST),
        (2, SECOND),
        (2, SECOND),
    ]
    assert collect_sorted_rows(reopened.read(Since(date(2024, 1, 2))), "n") == [
        (2,),
        (2,),
    ]
    assert (reopened.progress, reopened.last_written()) == ("filled", [SECOND])


def test_replace_with_empty_dataframe_clears_only_target_partition(table, frame):
    table.replace(frame(), [SECOND])
    assert collect_sorted_rows(table.read()) == [(1, FIRST)]


def test_replace_rejects_rows_outside_target_partitions(table, frame):
    with pytest.raises(ValueError, match="outside"):
        table.replace(frame((3, FIRST)), [SECOND])
    assert collect_sorted_rows(table.read()) == [(1, FIRST), (2, SECOND)]


def test_append_rejects_rows_with_missing_column(table, frame):
    with pytest.raises(AnalysisException, match="UNRESOLVED_COLUMN"):
        table.append(frame((3, FIRST)).drop("n"))


def test_failed_write_leaves_table_unchanged(table, frame):
    with pytest.raises(Exception, match="out of order"):
        table.replace(
            frame((3, SECOND)).filter("raise_error('out of order') IS NULL"),
            [SECOND],
            progress="later",
        )
    assert (collect_sorted_rows(table.read()), table.progress) == (
        [(1, FIRST), (2, SECOND)],
        "filled",
    )


def test_replaced_rows_stay_readable_until_cleanup(table, frame):
    before_df = table.read()
    old_folders = table.folders()
    table.replace(frame((3, SECOND)), [SECOND])
    assert collect_sorted_rows(before_df) == [(1, FIRST), (2, SECOND)]
    assert table.retired_folders() == old_folders[1:]


def test_clear_retired_removes_only_folders_written_by_this_process(
    table, frame, tmp_path
):
    external_folders = [
        tmp_path / "write=wearlier" / "dt=2024-01-08",
        tmp_path / "notes",
    ]
    for folder in external_folders:
        folder.mkdir(parents=True)
    replaced_folder = table.folders()[1]
    table.replace_where(col("n") > 1, frame((3, SECOND)), [SECOND])
    assert table.clear_retired() == [str(external_folders[0])]
    assert not Path(replaced_folder).exists() and all(
        folder.exists() for folder in external_folders
    )
    assert collect_sorted_rows(table.read()) == [(1, FIRST), (3, SECOND)]


def test_named_table_exposes_only_current_rows_to_sql(spark, frame):
    def query_catalog_table():
        return collect_sorted_rows(spark.sql("SELECT * FROM named_numbers"))

    table = NamedTable(spark, "named_numbers", SCHEMA, "dt")
    assert query_catalog_table() == []
    table.append(frame((1, FIRST), (2, SECOND)))
    with pytest.raises(Exception, match="out of order"):
        table.replace(
            frame((3, SECOND)).filter("raise_error('out of order') IS NULL"), [SECOND]
        )
    assert query_catalog_table() == [(1, FIRST), (2, SECOND)]
    reopened = NamedTable(spark, "named_numbers", SCHEMA, "dt")
    reopened.replace(frame((4, SECOND), (4, SECOND)), [FIRST, SECOND])
    assert query_catalog_table() == [(4, SECOND), (4, SECOND)]
    assert (
        reopened.clear_retired() == []
        and query_catalog_table() == collect_sorted_rows(reopened.read())
    )


def test_materialise_writes_to_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialise(spark.range(5)).inputFiles())


def test_scratch_folder_deletes_only_its_own_files_on_exit(spark):
    existing_df = materialise(spark.range(5))
    with scratch_folder(spark):
        files = [
            Path(urlparse(uri).path) for uri in materialise(existing_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert existing_df.count() == 5


def test_local_mode_uses_default_shared_root_when_unconfigured():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_shared_root(session) == get_shared_root(session)
    assert Path(get_shared_root(session)).is_dir()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"


def test_delimited_export_round_trips_arbitrary_strings(spark, tmp_path):
    rng = random.Random(11)
    alphabet = '"\\\t\n\r\0 ,#/Nnt0ё🚀﻿\x85 \x1a'
    texts = [None, "", " ", "\\N", '""', "x" * 100_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(4000)]
    rows = [
        (text, n, rng.choice([None, make_timestamp(62, 9000)]), rng.choice(texts[:50]))
        for n, text in enumerate(texts)
    ]
    schema = "a string, n int, t timestamp_ntz, b string"
    path = str(tmp_path / "export")
    write_delimited(spark.createDataFrame(rows, schema), path)

    loaded_rows = read_delimited(spark, path, schema).orderBy("n").collect()
    assert [tuple(row) for row in loaded_rows] == [(*row, None) for row in rows]
    files = list(Path(path).glob("*.csv"))
    assert sum(file.read_bytes().count(b"\n") for file in files) == len(rows) + len(
        files
    )


def test_malformed_lines_are_preserved_in_corrupt_record_column(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        "a\tt\nfine\t2024-01-08 00:00:00\nlate\tsoon\nshort\n"
    )
    loaded_df = read_delimited(spark, str(tmp_path), "a string, t timestamp_ntz")
    assert collect_sorted_rows(loaded_df, "a", CORRUPT_RECORD_COLUMN) == [
        ("fine", None),
        ("late", "late\tsoon"),
        ("short", "short"),
    ]
