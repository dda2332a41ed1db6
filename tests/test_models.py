"""The models on held-out leads, and what they must not see. The contacts below are made up for the tests."""

import json
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import size

from funnelworks.plans.models import customers, jobs
from funnelworks.plans.models.markov import absorption_probabilities
from funnelworks.plans.models.traits import ordinal_features
from funnelworks.sources.crm import SCHEMAS, read_table
from tests import model_scores
from tests.support import (
    assert_matches_sql_definition,
    assert_tables_equal,
    make_timestamp,
    make_custom_fields,
    make_log_row,
    collect_sorted_rows,
    run_sql,
    write_source,
)

CUTOFF = pd.Timestamp(jobs.DEFAULT_CUTOFF)


@pytest.fixture(params=["messy_source", "sample_source"])
def source(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_frames_equal(actual, expected, sort_keys):
    actual, expected = (
        pdf[expected.columns].sort_values(sort_keys, ignore_index=True)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


def read_source_tables(source):
    return {
        name: pq.read_table(f"{source}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def get_holdout_leads(source):
    outcomes = model_scores.get_lead_outcomes(source)
    return outcomes[(outcomes.started_at >= CUTOFF) & ~(outcomes.actual_days <= 1)]


def test_win_scores_rank_holdout_leads(spark, source, sample_source, tmp_path):
    predictions = to_pandas(
        jobs.lead_win_scoring(spark, source, target=str(tmp_path / "model"))
    )
    assert_frames_equal(
        predictions, get_holdout_leads(source)[["id", "started_at", "won"]], "id"
    )
    assert predictions.win_score.between(0, 1).all()
    assert PipelineModel.load(str(tmp_path / "model")).stages
    if source == sample_source:
        assert model_scores.compute_roc_auc(predictions) >= 0.7


def test_duration_estimates_beat_median_baseline(spark, source, sample_source):
    predictions = to_pandas(jobs.days_to_close_estimate(spark, source))
    assert_frames_equal(
        predictions,
        get_holdout_leads(source)[["id", "started_at", "actual_days"]],
        "id",
    )
    assert (
        np.isfinite(predictions.predicted_days) & (predictions.predicted_days >= 1)
    ).all()
    if source == sample_source:
        assert (
            model_scores.compute_relative_mae(
                predictions, model_scores.get_lead_outcomes(source), CUTOFF
            )
            < 0.97
        )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (jobs.lead_win_scoring, "win_score"),
        (jobs.days_to_close_estimate, "predicted_days"),
    ],
)
def test_rows_after_cutoff_and_first_day_do_not_leak_into_predictions(
    spark, sample_source, tmp_path, job, column
):
    tables = read_source_tables(sample_source)
    start_times = (
        model_scores.get_lead_outcomes(sample_source)
        .set_index("id")
        .started_at.to_dict()
    )
    for row in tables["lead_changes"]:
        if row["updated_at_dt"] >= CUTOFF and row["updated_at_dt"] > start_times[
            row["id"]
        ] + timedelta(days=1):
            row.update(
                status_id="142",
                custom_fields=make_custom_fields((501, "changed later")),
            )
    modified_source = write_source(tmp_path, **tables)
    assert_tables_equal(
        job(spark, modified_source).select("id", column),
        job(spark, sample_source).select("id", column),
    )


def test_predicted_reasons_beat_majority_class_baseline(spark, source, sample_source):
    predictions = to_pandas(jobs.refusal_reason_prediction(spark, source))
    losses = model_scores.get_loss_reasons(source)
    assert_frames_equal(
        predictions, losses[losses.updated_at_dt >= CUTOFF], ["id", "updated_at_dt"]
    )
    assert set(predictions.predicted_reason) <= set(
        losses.stated_reason[losses.updated_at_dt < CUTOFF].dropna()
    )
    if source == sample_source:
        assert model_scores.compute_accuracy_gain(predictions, losses, CUTOFF) >= 0.25


def test_stated_reason_does_not_leak_into_prediction(spark, sample_source, tmp_path):
    tables = read_source_tables(sample_source)
    for row in tables["status_transitions"]:
        if row["updated_at_dt"] >= CUTOFF and (row["custom_fields"] or "").endswith(
            "}]}]"
        ):
            entries = json.loads(row["custom_fields"])
            row["custom_fields"] = json.dumps(
                [entry for entry in entries if entry["id"] != 504]
            )
    unlabeled_df = jobs.refusal_reason_prediction(
        spark, write_source(tmp_path, **tables)
    )
    assert set(collect_sorted_rows(unlabeled_df, "stated_reason")) == {(None,)}
    assert_tables_equal(
        unlabeled_df.drop("stated_reason"),
        jobs.refusal_reason_prediction(spark, sample_source).drop("stated_reason"),
    )


@pytest.mark.parametrize(
    ("earlier", "expected"),
    [("[]", None), (make_custom_fields((504, " Dear")), "dear")],
)
def test_reason_prediction_handles_zero_or_one_training_class(
    spark, tmp_path, earlier, expected
):
    losses = [
        make_log_row("1", "143", make_timestamp(-20), custom_fields=earlier),
        make_log_row("2", "143", make_timestamp(0), custom_fields=None),
    ]
    predictions_df = jobs.refusal_reason_prediction(
        spark, write_source(tmp_path, status_transitions=losses)
    )
    assert collect_sorted_rows(predictions_df) == [
        ("2", make_timestamp(0), None, expected)
    ]


def test_leads_are_scored_without_training_data(spark, tmp_path):
    source = write_source(
        tmp_path,
        lead_changes=[
            make_log_row(
                "x", "77", make_timestamp(0), pipeline_id=None, custom_fields=None
            )
        ],
    )
    assert collect_sorted_rows(jobs.lead_win_scoring(spark, source)) == [
        ("x", make_timestamp(0), None, 0.5)
    ]
    assert jobs.days_to_close_estimate(spark, source).first().predicted_days >= 1


def test_free_text_reasons_map_to_standard_reasons(spark, sample_source):
    grouped = to_pandas(jobs.refusal_reason_grouping(spark, sample_source))
    assert grouped.reason.is_unique
    assert set(grouped.reason[grouped.method == "standard"]) == set(
        model_scores.REASON_VARIANTS
    )
    assert model_scores.compute_grouping_accuracy(grouped) >= 0.85


@pytest.mark.parametrize("repeats", [1, 100])
def test_reason_matching_is_independent_of_input_size(spark, tmp_path, repeats):
    reason_names = ["Price too high", "No answer", "Built in house", "Firm closed"]
    labeled_examples = [
        ("costly plan", 0),
        ("they declined", 0),
        ("they declined", 1),
        ("do not remember", None),
        ("asdf", 77),
    ]
    standard_rows = [
        ("price too high", "fair"),
        ("no answer", "call"),
        ("built in house", "web"),
    ] * 30
    expected = {
        ("do not remember", "call"): (None, "unmatched"),
        ("firm closed", "web"): ("firm closed", "standard"),
        ("prise too high", "call"): ("price too high", "spelling"),
        ("qwerty", "fair"): (None, "unmatched"),
        ("rather costly", "mail"): ("price too high", "wording"),
        ("the price is far too high for us", "call"): ("price too high", "wording"),
        ("they declined", "call"): ("no answer", "wording"),
    }
    source = write_source(
        tmp_path,
        lead_changes=[
            make_log_row(
                str(lead_id),
                "143",
                make_timestamp(1),
                custom_fields=make_custom_fields((501, channel), (504, reason)),
            )
            for lead_id, (reason, channel) in enumerate(
                [*standard_rows, *expected] * repeats
            )
        ],
        refusal_reasons=[
            {"reason_id": n, "reason_name": name} for n, name in enumerate(reason_names)
        ],
        reason_examples=[
            {"wording": wording, "reason_id": reason_id}
            for wording, reason_id in labeled_examples
        ],
    )
    rows = jobs.refusal_reason_grouping(spark, source).collect()
    matches_by_reason = {row.reason: (row.standard_reason, row.method) for row in rows}
    assert [matches_by_reason[reason] for reason, _ in expected] == list(
        expected.values()
    )


def test_reason_prediction_learns_many_rare_classes(spark, tmp_path):
    losses = [
        make_log_row(
            f"{day}-{n}",
            "143",
            make_timestamp(day),
            custom_fields=make_custom_fields(
                (501, f"channel {n}"), (504, f"reason {n}")
            ),
        )
        for n in range(120)
        for day in (-30, -20, 0)
    ]
    predictions_df = jobs.refusal_reason_prediction(
        spark, write_source(tmp_path, status_transitions=losses)
    )
    assert predictions_df.where("predicted_reason = stated_reason").count() == 120


def test_ordinal_features_distinguish_high_positions(spark):
    positions_df = spark.createDataFrame([(None,), (0,), (39,), (40,)], "position int")
    assert collect_sorted_rows(
        positions_df.select(size(ordinal_features("position")))
    ) == [(0,), (1,), (40,), (41,)]


def test_segments_are_compact_and_ordered_by_activity(spark, source):
    sql = """
        SELECT id, count(DISTINCT updated_at_dt) AS n_times, count(DISTINCT status_id) AS n_statuses,
               count(DISTINCT updated_at_dt::DATE) AS n_days,
               (max(updated_at_dt)::DATE - min(updated_at_dt)::DATE)::INT AS span_days
        FROM lead_changes GROUP BY id
    """
    segments_df = jobs.lead_activity_segments(spark, source)
    assert_tables_equal(segments_df.drop("segment"), run_sql(source, sql))
    segments = to_pandas(segments_df)
    nearest_centroid_rate, unexplained_variance_ratio = (
        model_scores.compute_segment_quality(segments)
    )
    assert nearest_centroid_rate >= 0.95 and unexplained_variance_ratio <= 0.3
    median_activity = segments.groupby("segment").n_times.median()
    assert (
        list(median_activity.index),
        median_activity.idxmin(),
        median_activity.idxmax(),
    ) == ([0, 1, 2, 3, 4], 0, 4)


def test_segmentation_handles_fewer_points_than_clusters(spark, tmp_path):
    changes = [
        make_log_row("1", "1", make_timestamp(0)),
        make_log_row("2", "1", make_timestamp(0)),
        make_log_row("3", "1", make_timestamp(0)),
        make_log_row("3", "2", make_timestamp(4)),
    ]
    segments_df = jobs.lead_activity_segments(
        spark, write_source(tmp_path, lead_changes=changes)
    )
    assert collect_sorted_rows(segments_df, "id", "segment") == [
        ("1", 0),
        ("2", 0),
        ("3", 1),
    ]


def test_leads_are_linked_transitively_by_normalized_contacts_ignoring_placeholders(
    spark, tmp_path
):
    contacts = [
        ("5", make_custom_fields((505, "+0 (11) 22-33"))),
        ("3", make_custom_fields((505, "none", "0112233"))),
        ("3", make_custom_fields((506, " One@mail.example"))),
        ("09", make_custom_fields((506, "one@mail.example"), (506, "none"))),
        ("1", make_custom_fields((505, "none"), (506, "none", "0112233"))),
        ("tmp-2", make_custom_fields((505, "0112233"))),
    ]
    changes = [
        make_log_row(lead_id, "1", make_timestamp(0), custom_fields=fields_json)
        for lead_id, fields_json in contacts
    ]
    groups_df = jobs.duplicate_lead_groups(
        spark, write_source(tmp_path, lead_changes=changes)
    )
    assert collect_sorted_rows(groups_df) == [
        (1, 1, 1),
        (3, 3, 3),
        (5, 3, 3),
        (9, 3, 3),
    ]


def test_lead_groups_are_unchanged_with_low_hot_key_limit(
    spark, monkeypatch, sample_source
):
    monkeypatch.setattr("funnelworks.operators.components.HOT_KEYS", 2)
    groups_df = customers.group_leads_by_contact(
        read_table(spark, sample_source, "lead_changes")
    )
    assert_matches_sql_definition(groups_df, "duplicate_lead_groups", sample_source)


def test_states_in_closed_cycle_have_zero_absorption_probability():
    goal, start, fallback, cycle_a, cycle_b = range(5)
    transition_matrix = np.zeros((5, 5))
    transition_matrix[start, [goal, fallback]] = transition_matrix[
        fallback, [start, cycle_a]
    ] = 0.5
    transition_matrix[cycle_a, cycle_b] = transition_matrix[cycle_b, cycle_a] = 1
    assert absorption_probabilities(
        transition_matrix, np.arange(5) == goal
    ).tolist() == [1, pytest.approx(2 / 3), pytest.approx(1 / 3), 0, 0]
