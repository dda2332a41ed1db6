"""Tests comparing the generic operators with brute-force Python implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from funnelworks.operators.components import connected_components
from funnelworks.operators.percentiles import histogram_percentiles
from funnelworks.operators.rankings import rank_top_items
from funnelworks.operators.spans import merge_spans
from funnelworks.operators.timelines import runs, with_neighbours
from tests.support import make_timestamp, collect_sorted_rows


@pytest.fixture(scope="module")
def histories():
    """Return time-ordered `(time, value)` events per key, from sparse to many per week, with short and long runs."""
    rng = random.Random(3)
    events_by_key = {}
    for key, n_events in enumerate([1, 2, 3, 8, 8, 30, 30, 400, 400]):
        offsets = sorted(rng.sample(range(0, 70 * 86_400, 3_600), n_events))
        events_by_key[key] = [
            (
                make_timestamp(seconds=offset),
                int(rng.random() < (0.5 if key % 2 else 0.03)),
            )
            for offset in offsets
        ]
    return events_by_key


@pytest.fixture(scope="module")
def events(spark, histories):
    rows = [(key, *event) for key, history in histories.items() for event in history]
    return spark.createDataFrame(rows, "k int, t timestamp_ntz, v int")


def test_neighbours_are_found_across_weeks(events, histories):
    expected = []
    for key, history in histories.items():
        times = [None, *(time for time, _ in history), None]
        expected += [
            (key, time, prev_time, next_time)
            for prev_time, time, next_time in zip(times, times[1:], times[2:])
        ]
    result_df = with_neighbours(events, ["k"], "t", ["v"])
    assert (
        collect_sorted_rows(
            result_df.selectExpr(
                "k", "t", "previous.t AS before", "following.t AS after"
            )
        )
        == expected
    )


def test_filter_pushdown_preserves_neighbours(events):
    predicate = expr("v <> previous.v OR following.v = 1")
    pushdown_df = with_neighbours(events, ["k"], "t", ["v"], predicate)
    assert collect_sorted_rows(pushdown_df) == collect_sorted_rows(
        with_neighbours(events, ["k"], "t", ["v"]).filter(predicate)
    )


def test_runs_are_merged_and_numbered_across_weeks(events, histories):
    expected = []
    for key, history in histories.items():
        expected_runs = [
            (value, [time for time, _ in run])
            for value, run in groupby(history, lambda event: event[1])
        ]
        next_starts = [times[0] for _, times in expected_runs[1:]] + [None]
        for run_no, ((value, times), next_at) in enumerate(
            zip(expected_runs, next_starts), 1
        ):
            expected.append(
                (key, run_no, value, times[0], times[-1], next_at, len(times))
            )
    columns = ["k", "run_no", "v", "first_at", "last_at", "next_at", "n_events"]
    assert collect_sorted_rows(runs(events, "k", "t", "v"), *columns) == expected


def test_merge_spans_gap_threshold_is_inclusive(spark):
    intervals = [(0, 0), (10, 10), (21, 100), (30, 35), (110, 110), (121, 121)]
    spans_df = spark.createDataFrame(
        [
            ("a", make_timestamp(seconds=start), make_timestamp(seconds=end), 1)
            for start, end in intervals
        ],
        "id string, first_at timestamp_ntz, last_at timestamp_ntz, n long",
    )
    expected_intervals = [(0, 10, 2), (21, 110, 3), (121, 121, 1)]
    expected_rows = [
        ("a", make_timestamp(seconds=start), make_timestamp(seconds=end), n)
        for start, end, n in expected_intervals
    ]
    assert (
        collect_sorted_rows(merge_spans(spans_df, 10, F.sum("n").alias("n")))
        == expected_rows
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randint(-9, 9) ** 5 for _ in range(size)]
        for size in (1, 2, 10, 100, 101, 3000)
    }
    counts = [
        (size, value, n)
        for size, values in groups.items()
        for value, n in Counter([*values, None]).items()
    ]
    histogram_df = spark.createDataFrame(counts, "g int, value long, n long")
    percentiles = [1, 50, 90, 99, 100]
    expected = [
        (
            size,
            *(
                sorted(values)[math.ceil(size * percentile / 100) - 1]
                for percentile in percentiles
            ),
        )
        for size, values in groups.items()
    ]
    assert (
        collect_sorted_rows(
            histogram_percentiles(histogram_df, ["g"], "value", "n", percentiles)
        )
        == expected
    )


def test_top_item_shares_are_relative_to_group_total(spark):
    df = spark.createDataFrame(
        [(1, item) for item in "cccbbaad"] + [(2, "z")], "g int, item string"
    )
    assert collect_sorted_rows(rank_top_items(df, ["g"], "item", count("*"), 2)) == [
        (1, 1, "c", 3, 3 / 8),
        (1, 2, "a", 2, 2 / 8),
        (2, 1, "z", 1, 1.0),
    ]


def find_connected_components(edges):
    """Return the graph's connected components as a set of frozensets by merging node sets for each edge."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(labels):
    nodes_by_label = defaultdict(list)
    for node, label in labels:
        nodes_by_label[label].append(node)
    assert all(len(set(nodes)) == len(nodes) for nodes in nodes_by_label.values())
    return set(map(frozenset, nodes_by_label.values()))


@settings(database=None, deadline=None, max_examples=4, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40))))
def test_connected_components_on_small_graphs(spark, edges):
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert group_by_label(labels_df.collect()) == find_connected_components(
        [(a, b) for a, b in edges if a != b]
    )


@pytest.mark.parametrize("n_hubs", [1, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, n_hubs
):
    monkeypatch.setattr("funnelworks.operators.components.HOT_KEYS", n_hubs)
    rng = random.Random(7)
    path_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    edges = path_edges + star_edges + random_edges + path_edges[:5]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert group_by_label(labels_df.collect()) == find_connected_components(edges)
