"""Parsing archive records and resolving revisits. All records, addresses and credentials are made up for the tests."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from funnelworks.llm.warc import canonicalize_url, parse_records, resolve_revisits
from tests.support import configured, collect_sorted_rows

START = datetime(2024, 3, 10, 6, tzinfo=UTC)
URL = "https://a.example/"


def make_warc_record(
    record_id,
    seconds,
    status,
    *headers,
    url=URL,
    body=b"",
    profile="server-not-modified",
    digest=None,
    marks=(),
):
    """Build a raw WARC record: a revisit if the status is 304, otherwise a response."""
    block = "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": "revisit" if status == 304 else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": url,
        "WARC-Date": (
            None
            if seconds is None
            else f"{START + timedelta(seconds=seconds):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Profile": (
            f"http://netpreserve.org/warc/1.1/revisit/{profile}"
            if status == 304
            else None
        ),
        "WARC-Payload-Digest": digest,
        "Content-Length": len(block),
        **dict(marks),
    }
    lines = [
        "WARC/1.1",
        *(f"{field}: {value}" for field, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@pytest.fixture
def parsed(spark):
    return lambda *records: parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )


def test_parsing_preserves_binary_payloads_and_retains_malformed_records(parsed):
    body = bytes(range(256)) * 4_000 + b"\r\n\r\n"
    record = make_warc_record(
        "r", 0, 200, "X-Note: café:", "\tfolded ", "x-note: again", body=body
    )
    valid_row, *malformed_rows = (
        parsed(record, None, b"", b"\xff\xfe", record[:30]).toArrow().to_pylist()
    )
    assert (
        valid_row["payload"],
        valid_row["captured_at"],
        valid_row["status"],
        valid_row["url"],
    ) == (body, START, 200, URL)
    assert valid_row["headers"] == [
        {"name": "x-note", "value": "café: folded"},
        {"name": "x-note", "value": "again"},
    ]
    assert [
        (row["record_id"], row["status"], row["payload"] or None)
        for row in malformed_rows
    ] == [(None, None, None)] * 4


def test_canonicalizes_url_variants(spark):
    canonical_by_url = {
        "HTTPS://user:made-up@A.Example:443?b=2&utm_source=x&a=1#top": "https://a.example/?a=1&b=2",
        "<http://a.example:80/Path?>": "http://a.example/Path",
        "http://a.example:443/x/": "http://a.example:443/x/",
        "a.example/x?gclid=1": "http://a.example/x",
        "http://a.example/%7euser/%41%2fb%c3%a9?%71=%3d%": "http://a.example/~user/A%2Fb%C3%A9?q=%3D%",
        "http://a.example/100%/%zz%2541": "http://a.example/100%/%zz%2541",
        "http://a.example/a/./b/../../../c//d/%2E%2e": "http://a.example/c//",
        "http://a.example/..a/b../.?to=/../": "http://a.example/..a/b../?to=/../",
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in canonical_by_url], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(col("url"))).collect())
        == canonical_by_url
    )


def test_revisits_resolve_to_latest_strictly_earlier_full_response(parsed, monkeypatch):
    monkeypatch.setattr("funnelworks.llm.warc.REVISITS_PER_SALT", 3)
    rng = random.Random(2)
    captures = [
        (
            f"r{n}",
            rng.choice([None, *range(0, 400_000, 1_800)]),
            rng.choice([200, 304, 304, 404]),
            url,
        )
        for n, url in enumerate(
            rng.choices([URL, f"{URL}rare", None], weights=[20, 2, 1], k=900)
        )
    ]
    captures += captures[:100]

    def get_latest_response_id(url, revisit_time):
        earlier_responses = [
            (seconds, record_id)
            for record_id, seconds, status, capture_url in captures
            if status == 200
            and capture_url == url
            and None not in (url, revisit_time, seconds)
            and seconds < revisit_time
        ]
        return max(earlier_responses, default=(None, None))[1]

    expected = [
        (record_id, get_latest_response_id(url, seconds))
        for record_id, seconds, status, url in captures
        if status == 304
    ]
    records = [
        make_warc_record(
            record_id, seconds, status, 'ETag: "1"', url=url, body=record_id.encode()
        )
        for record_id, seconds, status, url in captures
    ]
    conflicting_columns_df = parsed(*records).withColumns(
        dict.fromkeys(["response_id", "outcome", "stored", "hour"], lit("extra"))
    )
    actual = collect_sorted_rows(
        resolve_revisits(conflicting_columns_df), "record_id", "response_id", "payload"
    )
    assert actual == sorted(
        (record_id, response_id, response_id and response_id.encode())
        for record_id, response_id in expected
    )


def test_validators_determine_outcome_without_fallback_to_older_responses(parsed):
    old_last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    new_last_modified = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"
    resolved_df = resolve_revisits(
        parsed(
            make_warc_record("old", 0, 200, 'ETag: "0"'),
            make_warc_record(
                "strong", 10, 200, 'ETag: "1"', old_last_modified, digest="sha1:AA"
            ),
            make_warc_record("a", 11, 304, 'ETag: "1"', new_last_modified),
            make_warc_record("b", 11, 304, 'etag: W/"1"'),
            make_warc_record("c", 11, 304, old_last_modified),
            make_warc_record("d", 11, 304, digest="sha1:aa"),
            make_warc_record("e", 11, 304, 'ETag: "0"', old_last_modified),
            make_warc_record("f", 11, 304, new_last_modified),
            make_warc_record("g", 11, 304, 'ETag: "1"', digest="sha1:BB"),
            make_warc_record("weak", 20, 200, 'ETag: W/"2"'),
            make_warc_record("h", 21, 304, 'ETag: "2"'),
            make_warc_record("i", 21, 304, old_last_modified),
            make_warc_record("j", 0, 304, 'ETag: "0"'),
            make_warc_record("k", 21, 304, profile="identical-payload-digest"),
            None,
        )
    )
    failure_outcomes = ["validator_mismatch"] * 4 + [
        "unverifiable",
        "no_earlier_response",
    ]
    expected = [("resolved", b"")] * 4 + [
        (outcome, None) for outcome in failure_outcomes
    ]
    assert collect_sorted_rows(resolved_df, "record_id", "outcome", "payload") == [
        (record_id, *result) for record_id, result in zip("abcdefghij", expected)
    ]


def test_revisits_never_resolve_to_partial_responses(parsed):
    etag = 'ETag: "1"'
    records_df = parsed(
        make_warc_record("whole", 0, 200, etag, body=b"all of the page"),
        make_warc_record(
            "marked", 1, 200, etag, body=b"all of", marks={"WARC-Truncated": "length"}
        ),
        make_warc_record(
            "segment", 2, 200, etag, body=b"all", marks={"WARC-Segment-Number": 1}
        ),
        make_warc_record("cut", 3, 200, etag, body=b"all of the page")[:-5],
        make_warc_record("revisit", 4, 304, etag),
    )
    assert collect_sorted_rows(records_df.filter("partial"), "record_id") == [
        ("cut",),
        ("marked",),
        ("segment",),
    ]
    assert collect_sorted_rows(
        resolve_revisits(records_df), "response_id", "payload"
    ) == [("whole", b"all of the page")]


def test_salting_spreads_duplicate_revisits_across_partitions(
    spark, parsed, monkeypatch
):
    monkeypatch.setattr("funnelworks.llm.warc.REVISITS_PER_SALT", 10)
    records_df = parsed(
        make_warc_record("r", 0, 200, 'ETag: "1"'),
        *[make_warc_record("v", 1, 304, 'ETag: "1"')] * 1_000,
    )
    shuffle_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_settings):
        partition_sizes = [
            n_rows
            for _, n_rows in resolve_revisits(records_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) < 333


def test_only_permitted_headers_are_updated(parsed):
    stored_headers = [
        "Content-Length: 2",
        "X-Hop: 1",
        "Link: a",
        "Link: b",
        "Server: s",
        'ETag: "1"',
    ]
    revisit_headers = [
        "Content-Length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 2",
        "LINK: c",
        "Link: d",
        'ETag: "1"',
        "Age: 3",
    ]
    (row,) = resolve_revisits(
        parsed(
            make_warc_record("r", 0, 200, *stored_headers, body=b"hi"),
            make_warc_record("v", 1, 304, *revisit_headers),
        )
    ).collect()
    expected = [
        "content-length: 2",
        "x-hop: 1",
        "server: s",
        "link: c",
        "link: d",
        'etag: "1"',
        "age: 3",
    ]
    assert [f"{name}: {value}" for name, value in row.headers] == expected


def test_headers_listed_in_any_connection_header_are_not_updated(parsed):
    revisit_headers = [
        "Connection: X-First",
        "X-First: 2",
        "Connection: close, X-Second",
        "X-Second: 2",
        'ETag: "1"',
    ]
    records_df = parsed(
        make_warc_record("r", 0, 200, "X-Second: 1", 'ETag: "1"'),
        make_warc_record("v", 1, 304, *revisit_headers),
    )
    assert resolve_revisits(records_df).first().headers == [
        ("x-second", "1"),
        ("etag", '"1"'),
    ]


def test_empty_input_returns_no_revisits(parsed):
    assert resolve_revisits(parsed()).collect() == []
