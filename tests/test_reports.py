"""Edge-case tests for audits and reports, using small inputs with hand-computed results."""

from datetime import date

import pytest

from funnelworks.catalog import JOBS
from tests.support import (
    make_timestamp,
    make_card,
    make_custom_fields,
    make_log_row,
    collect_sorted_rows,
    write_source,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the named job on the given source tables."""
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_source(tmp_path, **tables)
    )


def make_lead_history(lead_id, *changes):
    """Build a lead's change log rows from (status, day) pairs."""
    return [
        make_log_row(lead_id, status, make_timestamp(day)) for status, day in changes
    ]


def test_stage_interval_spans_weeks_and_ignores_unknown_statuses(run):
    changes = make_lead_history(
        "a", ("1", 0), ("99", 3), ("1", 20), ("1", 30), ("2", 30), ("1", 31)
    )
    history_df = run("lead_stage_history", lead_changes=changes)
    assert collect_sorted_rows(
        history_df, "stay_no", "status_id", "valid_from", "valid_to", "n_states"
    ) == [
        (1, "1", make_timestamp(0), make_timestamp(30), 2),
        (2, "2", make_timestamp(30), make_timestamp(31), 1),
        (3, "1", make_timestamp(31), None, 1),
    ]


def test_lead_is_stalled_after_more_than_fourteen_days_regardless_of_saves(run):
    changes = [
        make_log_row("1", "2", make_timestamp(0, -1)),
        make_log_row("1", "2", make_timestamp(14)),
        make_log_row("2", "2", make_timestamp(0)),
    ]
    stalled_df = run(
        "stalled_leads",
        lead_changes=changes + make_lead_history("3", ("142", -9)),
        lead_cards=[make_card(1, "a"), make_card(1)],
    )
    assert collect_sorted_rows(
        stalled_df, "id", "last_saved_at", "days_in_stage", "name_lead"
    ) == [("1", make_timestamp(14), 14, "card")]


def test_stage_interval_starts_at_latest_reentry_with_ties_broken_by_highest_stage(run):
    reentered = make_lead_history(
        "a", ("2", 0), ("1", 1), ("2", 1.25), ("2", 1.5), ("2", 3)
    )
    tied_with_lower = make_lead_history(
        "b", ("2", 0), ("1", 1), ("2", 1), ("2", 2), ("1", 2)
    )
    tied_with_higher = make_lead_history(
        "c", ("2", 0), ("2", 0.5), ("3", 0.5), ("2", 1)
    )
    stalled_df = run(
        "stalled_leads",
        lead_changes=reentered
        + tied_with_lower
        + tied_with_higher
        + make_lead_history("d", ("1", 30)),
    )
    assert collect_sorted_rows(
        stalled_df, "id", "status_id", "entered_at", "last_saved_at"
    ) == [
        ("a", "2", make_timestamp(1.25), make_timestamp(3)),
        ("b", "2", make_timestamp(0), make_timestamp(2)),
        ("c", "2", make_timestamp(1), make_timestamp(1)),
    ]


def test_each_reopening_has_its_own_loss_and_outcome(run):
    changes = make_lead_history(
        "a", ("143", 0), ("143", 9), ("1", 20), ("2", 21), ("143", 40), ("142", 41)
    )
    reopenings_df = run(
        "reopened_leads",
        lead_changes=changes + make_lead_history("b", ("143", 0), ("3", 1)),
    )
    assert collect_sorted_rows(
        reopenings_df, "id", "lost_at", "reopened_at", "outcome", "outcome_at"
    ) == [
        ("a", make_timestamp(0), make_timestamp(20), "lost", make_timestamp(40)),
        ("a", make_timestamp(40), make_timestamp(41), "won", make_timestamp(41)),
        ("b", make_timestamp(0), make_timestamp(1), "open", None),
    ]


def test_funnel_depth_matches_any_ordered_subsequence_of_visits(run):
    second_attempt = make_lead_history(
        "a", ("2", 0), ("1", 1), ("3", 2), ("2", 9), ("3", 9)
    )
    depth_df = run(
        "ordered_funnel_depth",
        lead_changes=second_attempt
        + make_lead_history("b", ("2", 0), ("1", 1), ("142", 2)),
    )
    assert collect_sorted_rows(
        depth_df, "step_no", "n_credited", "n_visited", "n_in_order"
    ) == [
        (1, 2, 2, 2),
        (2, 2, 2, 1),
        (3, 2, 1, 1),
        (4, 1, 1, 0),
    ]


def test_attribution_ignores_channels_recorded_after_win(run):
    touches = [("1", 0, "web"), ("2", 8, "call"), ("142", 16, ""), ("142", 17, "fair")]
    changes = [
        make_log_row(
            "a",
            status,
            make_timestamp(day),
            custom_fields=make_custom_fields((501, channel)),
        )
        for status, day, channel in touches
    ]
    assert collect_sorted_rows(run("channel_attribution", lead_changes=changes)) == [
        ("call", 0, 0, 1, None),
        ("web", 1, 1, 0, 1.0),
    ]


def test_known_stock_counts_only_rows_captured_by_run_start(run):
    changes = [
        make_log_row("a", "1", make_timestamp(0)),
        make_log_row("a", "2", make_timestamp(1), ts_captured=make_timestamp(3)),
    ]
    runs = [{"run_id": day, "started_at": make_timestamp(day)} for day in (-1, 1, 3)]
    stock_df = run("known_stock_at_runs", lead_changes=changes, job_runs=runs).drop(
        "funnel_id"
    )
    assert collect_sorted_rows(stock_df) == [
        (1, "1", 0, 1, 0),
        (1, "2", 1, 0, 0),
        (3, "2", 1, 1, 1),
    ]


def test_late_stage_regression_removes_lead_from_reported_stage(run):
    changes = [
        make_log_row("1", "2", make_timestamp(1)),
        make_log_row("1", "1", make_timestamp(2), ts_captured=make_timestamp(7)),
    ]
    restated_df = run("late_row_restatement", lead_changes=changes).drop(
        "dt", "type_funnel"
    )
    assert collect_sorted_rows(restated_df) == [(1, 1, 1, 0, 0), (2, 1, 0, 0, 1)]


def test_survival_curve_censors_open_leads_at_current_age(run):
    recent_lead = make_log_row(
        "young", "1", make_timestamp(2), created_at_dt=make_timestamp(1)
    )
    changes = [
        recent_lead,
        *make_lead_history("a", ("143", 0)),
        *make_lead_history("b", ("142", 2)),
        *make_lead_history("c", ("1", 2)),
    ]
    curve_df = run("lead_survival_curve", lead_changes=changes)
    assert collect_sorted_rows(
        curve_df, "age_days", "n_at_risk", "still_open", "won_by_then"
    ) == [
        (0, 4, 0.75, 0),
        (1, 3, 0.75, 0),
        (2, 2, 0.375, 0.375),
    ]


def test_transition_chains_to_another_in_same_second_but_not_to_itself(run):
    status_changes = [(None, "1", 0), ("1", "2", 9), ("2", "3", 9), ("142", "142", 20)]
    transitions = [
        make_log_row("a", status, make_timestamp(day), old_status_id=old_status)
        for old_status, status, day in status_changes
    ]
    breaks_df = run("transition_chain_breaks", status_transitions=transitions)
    assert collect_sorted_rows(breaks_df) == [
        ("a", make_timestamp(20), "142", "142", make_timestamp(9), "2,3")
    ]


def test_unparseable_custom_fields_are_not_counted_as_edits(run):
    payloads = [
        make_custom_fields((501, "web")),
        None,
        make_custom_fields((501, "Web"), (507, "10")),
        "[]",
    ]
    changes = [
        make_log_row("a", "1", make_timestamp(7 * week), custom_fields=payload)
        for week, payload in enumerate(payloads)
    ]
    assert collect_sorted_rows(
        run("custom_field_edits", lead_changes=changes).drop("id")
    ) == [
        (make_timestamp(14), 501, "web", "Web", "changed"),
        (make_timestamp(14), 507, None, "10", "set"),
        (make_timestamp(21), 501, "Web", None, "cleared"),
        (make_timestamp(21), 507, "10", None, "cleared"),
    ]


def test_long_tag_list_just_below_min_support_is_not_mined(run):
    tags = [f"tag {n}" for n in range(40)]
    tag_strings = [",".join(tags)] * 4 + tags + [None] * 100
    tag_sets_df = run(
        "frequent_tag_sets",
        lead_cards=[
            make_card(lead_id, tags=tag_string)
            for lead_id, tag_string in enumerate(tag_strings)
        ],
    )
    assert collect_sorted_rows(tag_sets_df, "tag_set", "n_leads") == sorted(
        (tag, 5) for tag in tags
    )


def test_week_coverage_counts_rows_missed_by_latest_run(run):
    changes = [
        make_log_row("a", "1", make_timestamp(1)),
        make_log_row("a", "2", make_timestamp(2), ts_captured=make_timestamp(9)),
        make_log_row("a", "3", make_timestamp(8)),
    ]
    runs = [
        {"run_id": 1, "ds": "2024-01-15", "started_at": make_timestamp(7)},
        {"run_id": 2, "ds": "soon", "started_at": make_timestamp(20)},
    ]
    assert collect_sorted_rows(
        run("week_run_coverage", lead_changes=changes, job_runs=runs)
    ) == [
        (date(2024, 1, 8), 1, make_timestamp(7), 2, 1),
        (date(2024, 1, 15), 0, None, 1, 1),
    ]
