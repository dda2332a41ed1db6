"""Column expressions, against plain Python. The damaged JSON texts are made up for the tests."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, isnotnull, struct

from funnelworks.functions import custom_fields, times
from funnelworks.functions.tags import website_tag_count
from funnelworks.functions.text import normalize_label, parse_bigint
from tests.support import BOTH_TAGS, make_custom_fields


def evaluate_column(spark, column, values):
    """Evaluate `column` for each value, exposed as string column `x` and as compacted custom fields in `compact`."""
    df = spark.createDataFrame([(value,) for value in values], "x string")
    return [
        row[0]
        for row in df.withColumn("compact", custom_fields.compact_fields("x"))
        .select(column)
        .collect()
    ]


def test_parse_bigint_accepts_only_ascii_digits(spark):
    valid_cases = {"0": 0, "007": 7, "9" * 18: int("9" * 18)}
    invalid_inputs = [
        None,
        "",
        " 1",
        "1 ",
        "1\n",
        "-1",
        "+1",
        "1.0",
        "1e2",
        "١",
        "1" * 19,
        "tmp-1",
    ]
    assert evaluate_column(
        spark, parse_bigint("x"), [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_normalize_label_only_lowercases_and_trims_spaces(spark):
    assert evaluate_column(
        spark, normalize_label("x"), ["  НЕТ  Денег ", "\tA\xa0"]
    ) == ["нет  денег", "\ta\xa0"]


def test_website_tags_are_case_sensitive_substrings(spark):
    tags = [
        None,
        "",
        "лендинг,заявка с сайта",
        "Лендинг-зима",
        "Заявка\xa0с сайта",
        BOTH_TAGS,
    ]
    assert evaluate_column(spark, website_tag_count("x"), tags) == [0, 0, 0, 1, 0, 2]


@pytest.mark.parametrize("run_date", ["2024-01-15", "2024-1-17", "2024-01-21"])
def test_reported_week_is_week_before_run_date(run_date):
    assert times.reported_week(run_date) == date(2024, 1, 8)


def test_malformed_run_dates_are_rejected_in_python_and_spark(spark):
    invalid_dates = [
        None,
        "",
        "2023-11-31",
        "21.11.2023",
        "24-01-15",
        "1969-12-31",
        "2024-01-15\n",
        "2024-001-1",
        "2024-01",
    ]
    assert evaluate_column(spark, times.parse_run_date_column("x"), invalid_dates) == [
        None
    ] * len(invalid_dates)
    for run_date in invalid_dates:
        with pytest.raises(ValueError, match="run date"):
            times.parse_run_date(run_date)


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    timestamp_col = col("x").cast("timestamp_ntz")
    result_col = struct(
        times.epoch_seconds(timestamp_col),
        times.hour_start(timestamp_col),
        times.week_start(timestamp_col),
    )
    expected = (1710037800, datetime(2024, 3, 10, 2), date(2024, 3, 4))
    assert evaluate_column(spark, result_col, ["2024-03-10 02:30:00"]) == [expected]


def test_raw_reason_is_54th_quote_delimited_token(spark):
    inputs = [
        '"'.join(f"p{n}\n\\" for n in range(1, n_tokens + 1))
        for n_tokens in (0, 53, 54, 55)
    ]
    assert evaluate_column(spark, custom_fields.extract_raw_reason("x"), inputs) == [
        "",
        "",
        "p54\n\\",
        "p54\n\\",
    ]


def generate_field_entries(rng):
    """Generate random custom field entries with duplicate IDs, empty lists and JSON-like string values."""
    values = [
        "",
        "a",
        'say "x"',
        "back\\slash\\",
        "line\nbreak",
        "ё🚀",
        "null",
        '{"id":504,"name":"n","values":[',
        "]}",
    ]
    return [
        {
            "id": rng.choice([50, 501, 504, 5040]),
            "name": rng.choice(values),
            "values": [
                {"value": rng.choice(values)}
                | rng.choice([{}, {}, {"enum": 7}, {"more": {"id": 504}}])
                for _ in range(rng.randint(0, 2))
            ],
        }
        for _ in range(rng.randint(0, 4))
    ]


def test_field_parsing_is_independent_of_json_formatting(spark):
    rng = random.Random(0)
    json_formats = [
        {"separators": (",", ":"), "ensure_ascii": False},
        {"separators": (",", ":")},
        {"indent": 1},
    ]
    cases = [generate_field_entries(rng) for _ in range(600)]
    payloads = [
        json.dumps(entries, sort_keys=rng.random() < 0.2, **rng.choice(json_formats))
        for entries in cases
    ]
    result_col = array(
        custom_fields.field_value("compact", 504),
        custom_fields.filter_fields("compact", 504),
    )

    def extract_values(entries):
        return [[item["value"] for item in entry["values"]] for entry in entries]

    for entries, (value, filtered_json) in zip(
        cases, evaluate_column(spark, result_col, payloads)
    ):
        expected = extract_values(entry for entry in entries if entry["id"] == 504)
        assert value == (expected[0][0] if expected and expected[0] else None)
        assert extract_values(json.loads(filtered_json)) == expected


def test_compact_fields_returns_null_for_truncated_or_malformed_input(spark):
    valid_json = make_custom_fields((501, "web"), (504, "a]"))
    malformed_payloads = [
        None,
        "null",
        valid_json[1:-1],
        valid_json + "x",
        "[1]",
        "[null]",
        '[{"id":501}]',
        valid_json.replace('"', "'"),
    ]
    payloads = [
        valid_json[:length] for length in range(len(valid_json))
    ] + malformed_payloads
    assert evaluate_column(spark, custom_fields.compact_fields("x"), payloads) == [
        None
    ] * len(payloads)


def test_compact_fields_enforces_json_types_and_allows_negative_ids(spark):
    invalid_payloads = [
        make_custom_fields((501, value)) for value in (100, True, None, {"a": 1}, ["a"])
    ]
    invalid_payloads += [
        make_custom_fields((field_id, "web")) for field_id in ("501", 1.5, None)
    ] + ['[{"id":501,"name":5,"values":[]}]']
    valid_payloads = [
        make_custom_fields((field_id, "100"), (501, "web"))
        for field_id in (-1, -(2**63))
    ]
    assert evaluate_column(
        spark, isnotnull("compact"), invalid_payloads + valid_payloads
    ) == [False] * len(invalid_payloads) + [True] * len(valid_payloads)
    assert evaluate_column(
        spark, custom_fields.field_value("compact", 501), valid_payloads
    ) == ["web", "web"]


def test_long_fields_are_not_truncated(spark):
    note = 'a "quoted" \\ note\n' * 20_000
    payload = make_custom_fields(*[(508, "x", "y")] * 5_000, (504, note))
    assert evaluate_column(
        spark, custom_fields.field_value("compact", 504), [payload]
    ) == [note]
