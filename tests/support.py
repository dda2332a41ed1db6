"""Building small CRM tables, and comparing results. All rows built here are made up for the tests."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from funnelworks.definitions import definition
from funnelworks.sources.crm import SCHEMAS

MONDAY = datetime(2024, 1, 8)
MAIN_FUNNEL_ID = "2289430"
BOTH_TAGS = "Лендинг,Заявка с сайта"
STAGES = [
    {
        "id": int(MAIN_FUNNEL_ID),
        "status_id": status,
        "status_name": f"stage {status}",
        "status_sort": sort_key,
    }
    for status, sort_key in [
        ("1", "10"),
        ("2", "20"),
        ("3", "30"),
        ("142", "10000"),
        ("143", "11000"),
    ]
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_timestamp(days: float = 0, seconds: int = 0) -> datetime:
    """Return a timestamp offset from `MONDAY`, the start of the reporting week for the default run date."""
    return MONDAY + timedelta(days=days, seconds=seconds)


def make_log_row(lead_id: str, status: str, event_time: datetime, **overrides) -> dict:
    """Build a row for either log. Defaults to the main funnel, a lead created on `MONDAY` and no ingestion delay."""
    row = {
        "id": lead_id,
        "pipeline_id": MAIN_FUNNEL_ID,
        "status_id": status,
        "updated_at": str((event_time - datetime(1970, 1, 1)) // timedelta(seconds=1)),
        "updated_at_dt": event_time,
        "created_at_dt": MONDAY,
        "name": f"lead {lead_id}",
        "custom_fields": "[]",
        "ts_captured": event_time,
    }
    return row | overrides


def make_card(
    lead_id: int,
    name: str | None = "card",
    tags: str | None = "",
    funnel: int | None = int(MAIN_FUNNEL_ID),
) -> dict:
    """Build a `lead_cards` row."""
    return {"id": lead_id, "pipeline_id": funnel, "name": name, "tags": tags}


def make_custom_fields(*entries: tuple) -> str:
    """Serialize `(field_id, *values)` tuples as custom fields JSON."""
    return json.dumps(
        [
            {
                "id": field_id,
                "name": f"field {field_id}",
                "values": [{"value": value, "enum": 1} for value in values],
            }
            for field_id, *values in entries
        ],
        ensure_ascii=False,
        separators=(",", ":"),
    )


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the schema of a CRM table."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows,
            pa.schema(
                [
                    (column_name, _ARROW_TYPES[data_type])
                    for column_name, data_type in columns
                ]
            ),
        ),
        path,
    )


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write a source folder. Omitted tables are empty, except `funnel_stages`, which defaults to `STAGES`."""
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet",
            name,
            tables.get(name, STAGES if name == "funnel_stages" else []),
        )
    return str(folder)


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a source folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, sorted by their non-float values with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[table[name].to_pylist() for name in columns or table.column_names])
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicates and ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql_definition(result_df: DataFrame, name: str, source: str) -> None:
    """Assert that a result matches the output of the named SQL definition on a source folder."""
    assert_tables_equal(result_df, run_sql(source, definition(name)))


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
