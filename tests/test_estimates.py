"""Tests that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pytest

from funnelworks.plans.audits.jobs import approx_noisy_leads
from funnelworks.plans.reports.jobs import (
    approx_active_leads,
    approx_stage_age_quantiles,
)
from tests.support import (
    make_timestamp,
    make_log_row,
    collect_sorted_rows,
    run_sql,
    write_source,
)


@pytest.fixture(scope="module")
def crowded_source(tmp_path_factory):
    """Write enough leads in one funnel and stage to make sketches inexact. One hot key has a third of the rows."""
    rows = [
        make_log_row(
            str(n // 2 if n % 3 else 0), "1", make_timestamp(seconds=n * n % 800_000)
        )
        for n in range(120_000)
    ]
    return write_source(
        tmp_path_factory.mktemp("crowded"), lead_changes=rows, status_transitions=rows
    )


@pytest.fixture(params=["messy_source", "sample_source", "crowded_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_active_leads_are_within_five_percent(spark, source):
    sql = """
        WITH seen AS (SELECT coalesce(pipeline_id, '') AS funnel, updated_at_dt::DATE AS day, id FROM lead_changes)
        SELECT funnel, days.day, count(*) FILTER (seen.day = days.day), count(DISTINCT id) FILTER (seen.day = days.day),
               count(DISTINCT id) FILTER (seen.day > days.day - 7), count(DISTINCT id)
        FROM (SELECT DISTINCT funnel, day FROM seen) days JOIN seen USING (funnel)
        WHERE seen.day BETWEEN days.day - 27 AND days.day
        GROUP BY ALL
    """
    estimates = collect_sorted_rows(approx_active_leads(spark, source))
    for estimated, exact in zip(
        estimates, collect_sorted_rows(run_sql(source, sql)), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_age_quantile_rank_error_is_within_half_a_percent(spark, source):
    sql = """
        SELECT funnel, status_id, list(date_diff('second', created_at_dt, updated_at_dt))
        FROM (SELECT DISTINCT id, coalesce(pipeline_id, '') AS funnel, status_id, updated_at_dt, created_at_dt
              FROM status_transitions WHERE created_at_dt <= updated_at_dt)
        GROUP BY ALL
    """
    estimates = collect_sorted_rows(approx_stage_age_quantiles(spark, source))
    for estimated, (*stage_key, ages) in zip(
        estimates, collect_sorted_rows(run_sql(source, sql)), strict=True
    ):
        assert estimated[:5] == (*stage_key, len(ages), min(ages), max(ages))
        for quantile, age in zip((0.5, 0.9, 0.99), estimated[5:]):
            assert age in ages
            assert (
                np.less(ages, age).mean() - 0.005
                <= quantile
                <= np.less_equal(ages, age).mean() + 0.005
            )


def test_noisy_leads_include_all_heavy_hitters_and_no_low_volume_leads(spark, source):
    sql = """
        SELECT date_trunc('week', updated_at_dt)::DATE AS dt, id, count(*), (sum(count(*)) OVER (PARTITION BY dt))::INT
        FROM lead_changes GROUP BY dt, id
    """
    heavy_hitters = {
        (dt, lead_id): counts
        for dt, lead_id, *counts in collect_sorted_rows(
            approx_noisy_leads(spark, source)
        )
    }
    for dt, lead_id, n_rows, weekly_total in collect_sorted_rows(run_sql(source, sql)):
        if (dt, lead_id) in heavy_hitters:
            assert n_rows * 200 >= weekly_total
            assert heavy_hitters.pop((dt, lead_id)) == [
                weekly_total,
                pytest.approx(n_rows, abs=weekly_total / 200),
            ]
        else:
            assert n_rows * 100 < weekly_total
    assert not heavy_hitters
