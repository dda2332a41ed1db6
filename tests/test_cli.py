"""Test the command-line interface."""

import pytest

from funnelworks.catalog import JOBS
from funnelworks.cli import main
from funnelworks.plans.snapshot.store import get_snapshot_table
from tests.support import (
    assert_matches_sql_definition,
    make_timestamp,
    make_card,
    make_log_row,
    collect_sorted_rows,
    write_source,
)


def test_weekly_job_accepts_parameters_as_options(spark, tmp_path):
    changes = [
        make_log_row(lead_id, "1", make_timestamp(8), created_at_dt=make_timestamp(7))
        for lead_id in "12"
    ]
    source = write_source(
        tmp_path / "source",
        lead_changes=changes,
        lead_cards=[make_card(2, tags="Лендинг")],
    )
    target = str(tmp_path / "snapshot")
    main(
        [
            "weekly_funnel_snapshot",
            source,
            "--run-date",
            "2024-1-22",
            "--tag-rule",
            "either",
            "--target",
            target,
        ]
    )
    assert collect_sorted_rows(
        get_snapshot_table(spark, target).read(), "lead_id", "dt"
    ) == [(1, make_timestamp(7).date())]


def test_writes_report_as_plain_parquet_and_fails_if_output_exists(
    spark, messy_source, tmp_path
):
    arguments = [
        "stalled_leads",
        messy_source,
        "--days",
        "14",
        "--output",
        str(tmp_path / "report"),
    ]
    main(arguments)
    assert_matches_sql_definition(
        spark.read.parquet(arguments[-1]), "stalled_leads", messy_source
    )
    with pytest.raises(Exception, match="already exists"):
        main(arguments)


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--target", "t"], "required: --run-date"),
        (["--run-date", "2024-01-15"], "required: --target"),
        (["--run-date", "21.11.2023", "--target", "t"], "year-month-day"),
        (
            ["--run-date", "2024-01-15", "--target", "t", "--tag-rule", "some"],
            "either, both, never",
        ),
    ],
)
def test_missing_or_malformed_options_print_error_message(capsys, options, complaint):
    with pytest.raises(SystemExit):
        main(["weekly_funnel_snapshot", "source", *options])
    assert complaint in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in JOBS if name not in help_text] == []
