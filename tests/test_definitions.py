"""Test that every job with a SQL definition produces the same result as that definition."""

import pytest

from funnelworks.catalog import JOBS
from funnelworks.definitions import has_sql_definition
from tests.support import assert_matches_sql_definition, write_source

JOBS_WITH_DEFINITIONS = [name for name in JOBS if has_sql_definition(name)]


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_definition_on_sample_tables(spark, sample_source, name):
    assert_matches_sql_definition(JOBS[name](spark, sample_source), name, sample_source)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_definition_on_messy_tables(spark, messy_source, name):
    assert_matches_sql_definition(JOBS[name](spark, messy_source), name, messy_source)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_logs_and_cards(spark, tmp_path, name):
    source = write_source(tmp_path)
    result_df = JOBS[name](spark, source)
    if name in JOBS_WITH_DEFINITIONS:
        assert_matches_sql_definition(result_df, name, source)
    elif name == "contact_erasure":
        assert [(row.rows_before, row.rows_after) for row in result_df.collect()] == [
            (0, 0)
        ] * 4
    else:
        assert result_df.collect() == []
