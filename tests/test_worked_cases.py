"""Hand-computed test cases for each job's trickiest rule. The stage order is 1, 2, 3, won, lost."""

import pytest

from funnelworks.catalog import JOBS
from tests.support import (
    BOTH_TAGS,
    MAIN_FUNNEL_ID,
    STAGES,
    make_timestamp,
    make_card,
    make_custom_fields,
    make_log_row,
    collect_sorted_rows,
    write_source,
)

WEEK = make_timestamp().date()
TWO_FUNNEL_STAGES = STAGES + [stage | {"id": 5} for stage in STAGES]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given source tables and runs the named job on them."""
    return lambda name, **tables: JOBS[name](
        spark, write_source(tmp_path / name, **tables)
    )


def make_lead_history(lead_id, *events, **columns):
    """Build a lead's change log rows from (status, day) pairs."""
    return [
        make_log_row(lead_id, status, make_timestamp(day), **columns)
        for status, day in events
    ]


def make_transition(lead_id, old_status, new_status, day, **columns):
    """Build a status transition row for a lead created the week before the test week."""
    return make_log_row(
        lead_id,
        new_status,
        make_timestamp(day),
        old_status_id=old_status,
        created_at_dt=make_timestamp(-1),
        **columns,
    )


def test_open_lead_value_uses_latest_budget_and_win_probability(run):
    changes = [
        *make_lead_history(
            "a", ("1", 0), custom_fields=make_custom_fields((507, "900"))
        ),
        *make_lead_history(
            "a", ("2", 1), custom_fields=make_custom_fields((507, "100"))
        ),
        *make_lead_history(
            "a", ("2", 2), custom_fields=make_custom_fields((507, "unknown"))
        ),
        *make_lead_history("b", ("2", 0)),
        *make_lead_history(
            "c", ("2", 0), ("142", 1), custom_fields=make_custom_fields((507, "5000"))
        ),
    ]
    transitions = [
        make_transition("w", "2", "142", 0),
        *[make_transition(lead_id, "2", "143", 0) for lead_id in "xyz"],
    ]
    value_df = run(
        "open_funnel_value", lead_changes=changes, status_transitions=transitions
    )
    assert collect_sorted_rows(value_df) == [
        (int(MAIN_FUNNEL_ID), "2", 2, 1, 100, pytest.approx(0.25), pytest.approx(25))
    ]


def test_customers_are_deduplicated_by_phone_per_stage(run):
    changes = [
        *make_lead_history(
            "1", ("2", 0), custom_fields=make_custom_fields((505, "+0 11"))
        ),
        *make_lead_history(
            "2", ("1", 0), custom_fields=make_custom_fields((505, "0-1-1"))
        ),
        *make_lead_history("3", ("2", 0)),
    ]
    counts_df = run("weekly_stage_customers", lead_changes=changes)
    assert collect_sorted_rows(counts_df, "voronka", "n_leads", "n_customers") == [
        (1, 3, 2),
        (2, 2, 2),
    ]


def test_older_lead_conversion_can_exceed_one_and_is_null_without_denominator(run):
    transitions = [
        make_transition("1", "1", "3", 0),
        make_transition("2", "2", "3", 0),
        make_transition("3", "3", "143", 0),
    ]
    conversion_df = run(
        "weekly_stage_conversion",
        status_transitions=transitions,
        lead_cards=[make_card(1), make_card(1)],
    )
    expected = [(1, 0, None), (2, 1, None), (3, 2, 2.0), (4, 0, 0.0), (5, 1, None)]
    assert (
        collect_sorted_rows(
            conversion_df, "ladder_position", "n_leads", "step_conversion"
        )
        == expected
    )


def test_subtotals_count_distinct_leads_and_all_rows(run):
    later_loss = make_log_row("1", "143", make_timestamp(28), old_status_id="2")
    tables = {
        "lead_changes": make_lead_history("1", ("2", 0)),
        "status_transitions": [later_loss],
        "lead_cards": [make_card(1)] * 2,
    }
    totals_df = run("snapshot_rollup", **tables).filter(
        "stage = 'all' AND type_funnel = 'all'"
    )
    expected = [("2024-01", 4, 1, 0), ("2024-02", 4, 1, 1), ("all", 8, 1, 1)]
    assert (
        collect_sorted_rows(totals_df, "report_month", "n_rows", "n_leads", "n_lost")
        == expected
    )


def test_same_second_statuses_resolve_to_furthest_stage_excluding_lost(run):
    changes = make_lead_history(
        "a", ("1", 0), ("3", 0), ("2", 0), ("2", 0), ("143", 0), ("143", 1)
    )
    collapsed_df = run("same_second_collapse", lead_changes=changes)
    assert collect_sorted_rows(
        collapsed_df, "status_id", "order_key", "n_statuses"
    ) == [("3", 1704672000_30, 3)]
    changes += make_lead_history(
        "a", ("3", 0), created_at_dt=make_timestamp(2)
    ) + make_lead_history("a", ("2", 0), created_at_dt=make_timestamp(3))
    state_df = run("latest_open_state", lead_changes=changes)
    assert collect_sorted_rows(state_df, "status_id", "upd", "created_at_dt") == [
        ("3", make_timestamp(0), make_timestamp(2))
    ]


def test_latest_transitions_include_reopenings_and_exclude_reverted_advances(run):
    transitions = [
        make_transition("a", "143", "1", 0),
        make_transition("b", "2", "3", 0),
        make_transition("b", "2", "1", 1),
        make_transition("c", None, "2", 0),
    ]
    latest_df = run(
        "latest_transitions",
        status_transitions=transitions + [make_transition("c", None, "gone", 0)],
    )
    assert collect_sorted_rows(
        latest_df, "id", "new_status_id", "ind_old", "ind_new", "stages_before"
    ) == [
        ("a", "1", 5, 1, "1,2,3,142,143"),
        ("c", "2", 0, 2, ""),
    ]


def test_status_seen_at_previous_timestamp_is_not_a_stage_change(run):
    changes = make_lead_history("a", ("1", 0), ("2", 0), ("1", 9), ("2", 20), ("3", 21))
    transitions = [
        make_transition("a", "2", "3", 21),
        make_transition("a", "3", "142", 22),
    ]
    mismatches_df = run(
        "log_reconciliation", lead_changes=changes, status_transitions=transitions
    )
    assert collect_sorted_rows(mismatches_df, "updated_at_dt", "problem") == [
        (make_timestamp(20), "missing_transition"),
        (make_timestamp(22), "missing_change"),
    ]


def test_dwell_time_is_per_visit_and_median_is_not_interpolated(run):
    dwell_times_df = run(
        "stage_dwell_times",
        lead_changes=make_lead_history(
            "a", ("1", 0), ("2", 1), ("1", 2), ("1", 3), ("3", 5)
        ),
    )
    day_seconds = 86_400
    assert collect_sorted_rows(dwell_times_df.drop("funnel_id")) == [
        ("1", 2, 0, 2 * day_seconds, day_seconds, 3 * day_seconds),
        ("2", 1, 0, day_seconds, day_seconds, day_seconds),
        ("3", 0, 1, None, None, None),
    ]


def test_daily_stock_excludes_stage_entered_and_exited_on_same_day(run):
    stock_df = run(
        "daily_stage_stock",
        lead_changes=make_lead_history("a", ("1", 0), ("2", 2), ("3", 2.5)),
    )
    assert stock_df.count() == 3 * len(STAGES)
    assert collect_sorted_rows(
        stock_df.filter("n_leads + n_in + n_out > 0").drop("funnel_id")
    ) == [
        ("1", make_timestamp(0).date(), 1, 1, 0),
        ("1", make_timestamp(1).date(), 1, 0, 0),
        ("1", make_timestamp(2).date(), 0, 0, 1),
        ("3", make_timestamp(2).date(), 1, 1, 0),
    ]


def test_forecast_treats_inactive_weeks_as_self_transitions(run):
    forecast_df = run(
        "stage_stock_forecast",
        lead_changes=make_lead_history("a", ("1", 0), ("2", 14))
        + make_lead_history("b", ("1", 0)),
    )
    near_term_rows = collect_sorted_rows(
        forecast_df.filter("weeks_ahead <= 2 AND expected_leads > 0").drop("funnel_id")
    )
    assert [lead_count for _, _, lead_count in near_term_rows] == pytest.approx(
        [1, 0.75, 0.5625, 1, 1.25, 1.4375]
    )


def test_stream_matching_one_hour_tolerance_is_inclusive(run):
    delays = {"a": [3600], "b": [3601], "c": [-3601, -3600, 5]}
    changes = [
        make_log_row(
            lead_id, "1", make_timestamp(0), ts_captured=make_timestamp(0, delay)
        )
        for lead_id in delays
        for delay in delays[lead_id]
    ]
    transitions = [make_log_row(lead_id, "1", make_timestamp(0)) for lead_id in delays]
    matched_df = run(
        "stream_log_matching", lead_changes=changes, status_transitions=transitions
    )
    assert collect_sorted_rows(matched_df, "id", "confirmed_at") == [
        ("a", make_timestamp(0, 3600)),
        ("b", None),
        ("c", make_timestamp(0, -3600)),
    ]


def test_stage_sort_ties_are_broken_by_lexicographic_status_id(run):
    sort_keys = {"9": "20", "10": "020", "1": "100", "2": "-1"}
    stages = [
        {"id": 1, "status_id": status, "status_name": "", "status_sort": sort_key}
        for status, sort_key in sort_keys.items()
    ]
    stage_order_df = run("stage_ladders", funnel_stages=stages)
    assert collect_sorted_rows(
        stage_order_df, "rn", "ladder_size", "stages_passed"
    ) == [(0, 3, "10"), (1, 3, "10,9"), (2, 3, "10,9,1")]


def test_sunday_run_is_rerun_of_monday_and_invalid_date_writes_no_rows(run):
    run_dates = ["2024-01-15", "2024-1-21", "2024-2-30"]
    runs = [
        {"run_id": run_id, "ds": ds, "started_at": make_timestamp()}
        for run_id, ds in enumerate(run_dates)
    ]
    bounds_df = run("run_week_bounds", job_runs=runs)
    assert collect_sorted_rows(bounds_df, "run_id", "week_start", "is_rerun") == [
        (0, WEEK, False),
        (1, WEEK, True),
        (2, None, False),
    ]
    appends_df = run(
        "snapshot_scheduled_appends",
        job_runs=runs,
        lead_changes=make_lead_history("1", ("3", 0)),
    )
    assert collect_sorted_rows(appends_df) == [
        (0, WEEK, 3, 6),
        (1, WEEK, 3, 6),
        (2, None, 0, 0),
    ]


def test_time_to_win_is_null_when_win_precedes_creation(run):
    transitions = [
        make_transition("a", "1", "1", 0),
        make_transition("a", None, "2", 1),
        make_transition("a", "", "2", 1),
    ]
    milestones_df = run(
        "lead_milestones",
        lead_changes=make_lead_history("a", ("142", -2)),
        status_transitions=transitions,
    )
    assert collect_sorted_rows(
        milestones_df, "n_moves", "seconds_to_first_move", "seconds_to_win"
    ) == [(1, 2 * 86_400, None)]


def test_lead_with_one_card_without_excluded_tags_passes_every_tag_rule(run):
    cards = [
        make_card(1, tags=BOTH_TAGS),
        make_card(2, tags="Лендинг"),
        make_card(3, tags=BOTH_TAGS),
        make_card(3),
    ]
    impact_df = run(
        "tag_rule_impact",
        lead_changes=[
            make_log_row(lead_id, "1", make_timestamp(0)) for lead_id in "123"
        ],
        lead_cards=cards,
    )
    assert collect_sorted_rows(
        impact_df, "leads_no_rule", "leads_both_rule", "leads_either_rule"
    ) == [(3, 2, 1)]


def test_card_audit_joins_on_exact_id_string(run):
    cards = [
        make_card(1),
        make_card(2, None),
        make_card(2, "", funnel=5),
        make_card(3, funnel=None),
    ]
    changes = [
        make_log_row(lead_id, "1", make_timestamp(0))
        for lead_id in ("1", "01", "2", "3")
    ]
    audit_df = run("card_lookup_audit", lead_changes=changes, lead_cards=cards)
    expected = [
        ("01", "no_card", 0),
        ("2", "several_cards", 1),
        ("3", "other_funnel", 1),
    ]
    assert collect_sorted_rows(audit_df, "id", "problem", "n_names") == expected


def test_status_audit_reports_first_failed_check(run):
    stages = STAGES + [
        {"id": 5, "status_id": "7", "status_name": "", "status_sort": "x"}
    ]
    funnel_status_pairs = [
        (None, "9"),
        (MAIN_FUNNEL_ID, "1"),
        (MAIN_FUNNEL_ID, "7"),
        (MAIN_FUNNEL_ID, "9"),
        ("5", "7"),
    ]
    changes = [
        make_log_row("a", status, make_timestamp(0), pipeline_id=funnel_id)
        for funnel_id, status in funnel_status_pairs
    ]
    audit_rows = collect_sorted_rows(
        run("unknown_status_audit", lead_changes=changes, funnel_stages=stages)
    )
    assert [row[3] for row in audit_rows] == [
        "unknown_funnel",
        "foreign_status",
        "unknown_status",
        "unsorted_stage",
    ]


def test_capture_delay_uses_first_delivery_of_each_event(run):
    arrivals = [
        ("a", make_timestamp(0, -5)),
        ("a", make_timestamp(30)),
        ("b", make_timestamp(7, -1)),
        ("c", make_timestamp(7)),
    ]
    changes = [
        make_log_row(lead_id, "1", make_timestamp(0), ts_captured=captured_at)
        for lead_id, captured_at in arrivals
    ]
    profile_df = run("capture_delay_profile", lead_changes=changes).drop(
        "log_name", "change_date"
    )
    assert collect_sorted_rows(profile_df) == [(4, 3, 604_799, 604_800, 604_800, 1)]


def test_lead_with_two_loss_reasons_counts_toward_both_and_is_duplicated_in_snapshot(
    run,
):
    def make_loss_row(lead_id, reason):
        return make_log_row(
            lead_id, "143", make_timestamp(0), custom_fields='"' * 53 + reason
        )

    losses = [
        make_loss_row("1", " Dear"),
        make_loss_row("1", "late"),
        make_loss_row("2", "dear"),
        make_loss_row("3", ""),
    ]
    ranking_df = run("refusal_reason_ranking", lead_changes=losses)
    assert collect_sorted_rows(ranking_df, "reason_rank", "reason", "share") == [
        (1, "dear", 1.0),
        (2, "late", 0.5),
    ]
    duplicates_df = run(
        "snapshot_double_counts", lead_changes=losses, lead_cards=[make_card(1)] * 2
    )
    assert collect_sorted_rows(
        duplicates_df, "lead_id", "n_rows", "n_field_versions", "n_cards"
    ) == [(1, 8, 2, 2)]


def test_trend_zero_fills_weeks_without_entries(run):
    transitions = [
        make_transition("a", None, "2", 0),
        make_transition("b", "1", "2", 0),
        make_transition("a", "2", "2", 7),
        make_transition("c", "1", "2", 14),
    ]
    trend_df = run("stage_entry_trend", status_transitions=transitions).filter(
        "status_id = '2'"
    )
    assert [row[3:] for row in collect_sorted_rows(trend_df)] == [
        (2, None, None, 2.0),
        (0, -2, -1.0, 1.0),
        (1, 1, None, 1.0),
    ]


def test_reopened_lead_still_counts_as_lost_in_cohort(run):
    outcomes_df = run(
        "cohort_outcomes",
        lead_changes=make_lead_history("a", ("143", 6), ("142", 14))
        + make_lead_history("b", ("1", 0)),
    )
    assert collect_sorted_rows(outcomes_df, "age_weeks", "n_lost", "win_rate") == [
        (0, 1, 0.0),
        (1, 1, 0.0),
        (2, 1, 0.5),
    ]


def test_transitions_are_deduplicated_and_classified_by_first_matching_rule(run):
    status_pairs = [
        "1 1",
        "1 9",
        "1 143",
        "143 142",
        "1 142",
        "3 1",
        "1 2",
        "1 3",
        "1 3",
    ]
    transitions = [make_transition("a", *pair.split(), 0) for pair in status_pairs]
    skipped_by_kind = dict(
        collect_sorted_rows(
            run("weekly_move_kinds", status_transitions=transitions),
            "move_kind",
            "stages_skipped",
        )
    )
    assert skipped_by_kind == dict.fromkeys(
        "unchanged off_ladder lost reopened back step".split(), 0
    ) | {"won": 2, "skip": 1}
    matrix_df = run("stage_transition_matrix", status_transitions=transitions).filter(
        "old_status_id = '1'"
    )
    assert collect_sorted_rows(matrix_df, "status_id", "share") == [
        ("142", 0.25),
        ("143", 0.25),
        ("2", 0.25),
        ("3", 0.25),
    ]


def test_loss_takes_precedence_over_same_second_win_in_tag_outcomes(run):
    cards = [
        make_card(1, tags=" VIP,vip,"),
        make_card(1, tags="vip"),
        make_card(2, tags="vip"),
        make_card(3, tags="Vip"),
    ]
    changes = make_lead_history("1", ("142", 1), ("143", 1)) + make_lead_history(
        "2", ("143", 0), ("142", 1)
    )
    assert collect_sorted_rows(
        run("tag_outcomes", lead_changes=changes, lead_cards=cards)
    ) == [("vip", 3, 1, 1, 0, 1, 0.5)]


def test_transfer_counts_only_wins_in_destination_funnel(run):
    changes = make_lead_history("a", ("1", 0), ("142", 2)) + make_lead_history(
        "a", ("1", 1), pipeline_id="5"
    )
    transfers_df = run(
        "funnel_transfers", lead_changes=changes, funnel_stages=TWO_FUNNEL_STAGES
    )
    assert collect_sorted_rows(
        transfers_df, "to_funnel", "n_transfers", "n_won_after"
    ) == [(5, 1, 0), (int(MAIN_FUNNEL_ID), 1, 1)]


def test_lead_paths_ignore_repeat_stage_visits(run):
    changes = make_lead_history(
        "a", ("3", 0), ("2", 0), ("1", 1), ("2", 2)
    ) + make_lead_history("b", ("2", 0), ("3", 1), ("1", 2))
    assert collect_sorted_rows(
        run("top_lead_paths", lead_changes=changes), "path", "n_leads"
    ) == [("2>3>1", 2)]


class TestValuesOfTheWrongType:
    """A number in a string field makes a custom_fields payload unparseable; a negative field ID does not."""

    READABLE = make_custom_fields(
        (-1, "minus"), (501, "web"), (504, "dear"), (505, "011")
    )
    UNREADABLE = make_custom_fields(
        (501, "call"), (504, "late"), (505, "011"), (507, 100)
    )
    CHANGES = [
        *make_lead_history("1", ("1", 0), custom_fields="[]"),
        *make_lead_history("1", ("1", 1), custom_fields=READABLE),
        *make_lead_history("1", ("142", 2), custom_fields=UNREADABLE),
        *make_lead_history("2", ("1", 0), custom_fields=UNREADABLE),
        *make_lead_history(
            "3", ("1", 0), custom_fields=make_custom_fields((505, "011"))
        ),
    ]
    LOSSES = [
        make_transition("1", "1", "143", 0, custom_fields=READABLE),
        make_transition("2", "1", "143", 0, custom_fields=UNREADABLE),
    ]

    @pytest.mark.parametrize(
        ("name", "columns", "expected"),
        [
            (
                "custom_field_values",
                "field_value",
                [("011",), ("011",), ("dear",), ("minus",), ("web",)],
            ),
            (
                "custom_field_edits",
                "field_id edit_kind",
                [(-1, "set"), (501, "set"), (504, "set"), (505, "set")],
            ),
            (
                "channel_attribution",
                "channel n_leads won_last_touch",
                [("", 2, 0), ("web", 1, 1)],
            ),
            ("duplicate_lead_groups", "lead_id group_id", [(1, 1), (2, 2), (3, 1)]),
            ("refusal_reason_audit", "verdict", [("differ",), ("unreadable",)]),
            ("loss_stage_breakdown", "reason", [("",), ("dear",)]),
        ],
    )
    def test_jobs_skip_only_unparseable_payloads(self, run, name, columns, expected):
        result_df = run(name, lead_changes=self.CHANGES, status_transitions=self.LOSSES)
        assert collect_sorted_rows(result_df, *columns.split()) == expected
