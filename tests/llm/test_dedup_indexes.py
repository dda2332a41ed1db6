"""Tests for exact and line deduplication and their digest indexes."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from funnelworks.llm import jobs
from funnelworks.llm.digest_index import DigestIndex, LevelledIndex
from funnelworks.llm.exact_dedup import find_exact_duplicates
from funnelworks.llm.line_dedup import drop_repeated_lines
from funnelworks.sources.folders import Folder
from tests.llm.corpora import CONFLICTING_COLUMNS, run_sql_definition, make_documents_df
from tests.support import assert_tables_equal, collect_sorted_rows


def make_digests_df(spark, byte_values, owner):
    return spark.createDataFrame(
        [(bytes([value]), owner) for value in byte_values],
        "digest binary, owner bigint",
    )


def test_exact_dedup_matches_sql_definition(spark, corpus):
    assert_tables_equal(
        jobs.exact_dedup(spark, corpus), run_sql_definition("exact_dedup", corpus)
    )


def test_line_dedup_matches_sql_definition(spark, corpus):
    assert_tables_equal(
        jobs.line_dedup(spark, corpus), run_sql_definition("line_dedup", corpus)
    )


def test_incremental_dedup_keeps_indexed_documents_and_is_idempotent(spark, tmp_path):
    def process_batch(*rows):
        result = find_exact_duplicates(
            make_documents_df(spark, rows),
            DigestIndex(spark, str(tmp_path / "an index"), buckets=3),
        )
        return collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept")

    assert process_batch((1, "Äb"), (2, "ÄB"), (3, "äb")) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    for _ in range(2):
        assert process_batch((7, "äB"), (8, None), (9, "")) == [
            (7, 3, 1, False),
            (8, 9, 2, False),
            (9, 9, 2, True),
        ]
    assert collect_sorted_rows(
        DigestIndex(spark, str(tmp_path / "an index")).entries(), "owner"
    ) == [(2,), (3,), (9,)]


def test_line_dedup_keeps_lines_in_first_document_across_batches(spark, tmp_path):
    def process_batch(*rows):
        docs = make_documents_df(spark, rows).selectExpr("*", "'stale' AS n_lines")
        result = drop_repeated_lines(
            docs, LevelledIndex(spark, str(tmp_path), buckets=2, fan_in=2)
        ).toArrow()
        assert result.column_names == [*docs.columns, "n_dropped"]
        assert set(collect_sorted_rows(result, *CONFLICTING_COLUMNS)) == {
            ("extra",) * len(CONFLICTING_COLUMNS)
        }
        return collect_sorted_rows(result, "doc_id", "text", "n_lines", "n_dropped")

    ten_chars = "abcdefghi🚀"
    nine_chars = "abcdefgh🚀"
    first_batch = [
        (5, f"{ten_chars}\n{nine_chars}\n{ten_chars}"),
        (6, f"{nine_chars}\n \t{ten_chars.upper()}\r\nmine alone"),
    ]
    assert process_batch(*first_batch) == [
        (5, first_batch[0][1], 3, 0),
        (6, f"{nine_chars}\nmine alone", 3, 1),
    ]
    for _ in range(2):
        assert process_batch(
            (1, "Mine alone"), (2, f"a fresh line\n{ten_chars}\n")
        ) == [(1, "", 1, 1), (2, "a fresh line\n", 3, 1)]


def test_full_levels_are_compacted_into_sorted_buckets(spark, tmp_path):
    index = LevelledIndex(spark, str(tmp_path), buckets=2, fan_in=2)
    levels = []
    for batch_id in range(4):
        index.add(
            make_digests_df(
                spark, range(10 * batch_id, 10 * batch_id + 20), owner=batch_id
            )
        )
        levels.append(sorted(index.run_levels.values()))
    assert levels == [[0], [1], [0, 1], [2]]
    assert collect_sorted_rows(index.entries()) == [
        (bytes([n]), max(n // 10 - 1, 0)) for n in range(50)
    ]
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(tmp_path).glob("run-*/*.parquet")
    ]
    assert len(buckets) == 2 and all(bucket == sorted(bucket) for bucket in buckets)


def test_failure_before_manifest_commit_leaves_index_unchanged(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise OSError("power cut")

    LevelledIndex(spark, str(tmp_path), buckets=2).add(
        make_digests_df(spark, [1], owner=1)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "publish_text", fail_publish)
        LevelledIndex(spark, str(tmp_path)).add(make_digests_df(spark, [2], owner=2))
    reopened = LevelledIndex(spark, str(tmp_path), buckets=5)
    assert (
        collect_sorted_rows(reopened.entries()),
        reopened.buckets,
        len(reopened.retired_runs()),
    ) == ([(b"\x01", 1)], 2, 1)


def test_index_lookup_shuffles_only_the_batch(spark, capsys):
    index = DigestIndex(spark, buckets=3)
    for batch_id in range(2):
        index.add(make_digests_df(spark, [batch_id], owner=batch_id))
    index.with_owners(make_digests_df(spark, [1], owner=0).select("digest")).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and len(re.findall("Exchange", plan)) == 1
    )
