"""Tests for shingling, SetSketches and near-duplicate clustering, checked against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData
from pyspark.sql.functions import expr

from funnelworks.llm import corpus as corpus_tools
from funnelworks.llm import jobs, near_dedup, set_sketch
from funnelworks.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from funnelworks.llm.words import TokenizedTexts, mix64
from tests.llm.corpora import (
    run_sql_definition,
    replace_words,
    make_documents_df,
    generate_text,
)
from tests.support import assert_tables_equal, collect_sorted_rows


def shingles(text):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def cluster_by_brute_force(texts, threshold_pct):
    sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            sets[a]
            and labels[a] != labels[b]
            and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def hashes(start, end):
    return mix64(np.arange(start + 1, end + 1, dtype=np.uint64))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([" ", "\n", "\x0b", "a", "A", "é", "É", "\0", "eightchr"])
        ),
        min_size=1,
    )
)
def test_shingle_hashing_preserves_intersection_sizes(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    hashed_sets = [
        set(shingle_hashes)
        for shingle_hashes in TokenizedTexts(pa.array(texts)).shingle_sets(5)
    ]
    raw_sets = list(map(shingles, texts))
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in raw_sets] for b in raw_sets
    ]


@pytest.mark.parametrize("size", [1, 7, 300, 20_000])
def test_merged_sketches_equal_sketch_of_union(size):
    sets = [
        hashes(0, size),
        hashes(size // 2, 3 * size),
        hashes(0, 3 * size),
        hashes(0, 0),
    ]
    first, second, union, empty = set_sketch.build_sketches(sets, 272)
    assert (set_sketch.merge_sketches(first, second) == union).all() and (
        set_sketch.merge_sketches(first, empty) == first
    ).all()
    assert 0 < union.min() and union.max() < 255


@pytest.mark.parametrize(
    ("shared", "own", "other"),
    [(90, 5, 5), (17, 3, 0), (500, 100, 400), (0, 50, 50), (9, 0, 0)],
)
def test_estimates_are_unbiased_and_no_worse_than_minhash(shared, own, other):
    similarity = shared / (shared + own + other)
    estimates = []
    collision_rates = []
    for start in range(0, 200_000, 1_000):
        sets = [
            hashes(start, start + own + shared),
            hashes(start + own, start + own + shared + other),
        ]
        registers = set_sketch.build_sketches(sets, 272)
        sizes = np.array([own, other]) + shared
        estimates.extend(
            set_sketch.estimate_similarity(
                registers[0], sizes[0], registers[1:], sizes[1:]
            )
        )
        collision_rates.append((registers[0] == registers[1]).mean())
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert (
        np.std(estimates)
        <= 1.1 * (max(similarity * (1 - similarity), 0.02) / 272) ** 0.5
    )
    assert (
        np.mean(collision_rates)
        >= set_sketch.min_collision_probability(similarity) - 0.005
    )


def test_near_dedup_matches_sql_definition(spark, corpus):
    assert_tables_equal(
        jobs.near_dedup(spark, corpus), run_sql_definition("near_dedup", corpus)
    )


@pytest.mark.parametrize("block_shingles", [6_000, 600_000])
def test_clustering_matches_brute_force_on_chains_dense_clusters_and_shared_passages(
    spark, block_shingles
):
    rng = random.Random(3)
    words = generate_text(1, 600).split()
    chain = [" ".join(words[start : start + 150]) for start in range(0, 440, 11)]
    dense_cluster = [
        replace_words(generate_text(2, 200), *rng.sample(range(200), rng.randint(1, 4)))
        for _ in range(120)
    ]
    with_shared_passage = [
        f"{generate_text(3, 100)} {generate_text(1000 + n, rng.randint(6, 25))}"
        for n in range(40)
    ]
    texts = chain + dense_cluster + with_shared_passage + [generate_text(4)] * 20
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), 0.85, block_shingles=block_shingles
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "component_id"
    ) == cluster_by_brute_force(texts, 85)


def test_dense_cluster_is_not_replicated_for_each_small_neighboring_cluster(
    spark, monkeypatch
):
    dense_cluster = [
        replace_words(generate_text(2, 200), position) for position in range(200)
    ]
    neighbors = [
        f"{generate_text(2, 200)} {generate_text(1000 + n, 150)}" for n in range(60)
    ]
    texts = dense_cluster + neighbors + [replace_words(text, 300) for text in neighbors]
    original_families = near_dedup._families
    original_apply = GroupedData.applyInArrow
    udf_row_counts = []

    def spy_apply(grouped, *args):
        udf_row_counts.append(sum(row["count"] for row in grouped.count().collect()))
        return original_apply(grouped, *args)

    def assign_family_per_pair(*args):
        family_id = expr("IF(doc_id < 200, 0, 200 + (doc_id - 200) % 60)")
        return original_families(*args).withColumns(
            {"family": family_id, "anchor": family_id}
        )

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    monkeypatch.setattr(near_dedup, "_families", assign_family_per_pair)
    clusters_df = cluster_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(
        clusters_df, "doc_id", "component_id"
    ) == cluster_by_brute_force(texts, 80)
    assert len(texts) < sum(udf_row_counts) < 10 * len(texts)


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_drops_larger_id_of_pair_exactly_at_threshold(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(corpus_tools, "BROADCAST_IDS", broadcast_ids)
    # The first pair shares 80 of 100 shingles (at the threshold); the second shares 79 of 100.
    docs = make_documents_df(
        spark,
        enumerate(
            [
                generate_text(1, 104),
                generate_text(1, 84),
                generate_text(2, 104),
                generate_text(2, 83),
                "",
                "",
            ],
            1,
        ),
    )
    assert_tables_equal(drop_near_duplicates(docs), docs.filter("doc_id <> 2"))
