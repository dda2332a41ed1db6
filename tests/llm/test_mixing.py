"""Tests for source mixing: targets, epochs and weighted sampling, checked against brute-force implementations."""

import math
import struct
from collections import Counter, defaultdict
from itertools import cycle

import pytest
import xxhash
from pyspark.sql.functions import col, lit, nullif

from funnelworks.llm import jobs
from funnelworks.llm.corpus import word_count
from funnelworks.llm.mixing import Mixer
from tests.llm.corpora import make_documents_df, read_document_rows
from tests.support import collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        remaining_budget, remaining_weight = sum(sizes.values()) - sum(
            targets.values()
        ), sum(weights.values())
        allocations = {
            source: remaining_budget * weight / remaining_weight
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if allocations[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def compute_exponential_key(doc_id, weight, seed):
    hash_value = xxhash.xxh64_intdigest(
        struct.pack("<i", seed), xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
    )
    return (
        -math.log(((hash_value >> 12) + 0.5) / 2**52) / weight
        if weight > 0
        else math.inf
    )


def test_each_source_is_within_half_a_document_of_target(spark, corpus):
    sizes = defaultdict(Counter)
    for row in read_document_rows(corpus):
        sizes[row["source"]][row["doc_id"]] += len(row["text"].encode().split())
    targets = compute_redistributed_targets(
        {source: doc_sizes.total() for source, doc_sizes in sizes.items()}
    )
    plan = jobs.source_mix(spark, corpus).collect()
    expected = [
        (row["doc_id"], len(row["text"].encode().split()))
        for row in read_document_rows(corpus)
    ]
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(expected)
    for source, doc_sizes in sizes.items():
        rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (doc_sizes.total(), pytest.approx(targets[source]))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(doc_sizes.values()) / 2
        )
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


def test_partial_epoch_samples_documents_with_smallest_keys(spark):
    sizes = {doc_id: 1 + doc_id % 9 for doc_id in range(600)}
    docs = make_documents_df(
        spark,
        [(doc_id, "w " * size, "ab"[doc_id % 2]) for doc_id, size in sizes.items()]
        + [(-1, "w", "c")],
    )
    mixer = Mixer(
        docs, word_count(col("text")), quality=nullif(col("doc_id") % 5, lit(0)), seed=7
    )
    quotas = mixer.quotas(
        spark.createDataFrame([("a", 24.0), ("b", 9.0)], WEIGHTS_SCHEMA), share=1.65
    )

    expected = Counter()
    for parity, weight in enumerate((24, 9)):
        ids = sorted(
            range(parity, 600, 2),
            key=lambda doc_id: (compute_exponential_key(doc_id, doc_id % 5, 7), doc_id),
        )
        epochs, remaining_budget = divmod(
            1.65 * (sum(sizes.values()) + 1) * weight / 33,
            sum(sizes[doc_id] for doc_id in ids),
        )
        for doc_id in ids:
            expected[doc_id] = int(epochs) + (sizes[doc_id] / 2 < remaining_budget)
            remaining_budget -= sizes[doc_id]
    mixed = mixer.mix(quotas).toArrow()
    assert Counter(mixed["doc_id"].to_pylist()) == Counter(
        dict(collect_sorted_rows(mixer.plan(quotas), "doc_id", "copies"))
    )
    assert Counter(mixed["doc_id"].to_pylist()) == expected
    assert mixed.column_names == docs.columns and set(collect_sorted_rows(mixed)) < set(
        collect_sorted_rows(docs)
    )


def test_small_sample_selects_documents_in_proportion_to_quality(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'web' AS source")
    mixer = Mixer(docs, lit(1), quality=1 + 2 * (col("doc_id") % 2))
    sampled_rows = mixer.mix(
        mixer.quotas(spark.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA), share=0.05)
    ).collect()
    assert len(sampled_rows) == 2_000
    assert sum(row.doc_id % 2 for row in sampled_rows) == pytest.approx(1_500, abs=70)
