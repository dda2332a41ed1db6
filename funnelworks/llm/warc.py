"""Resolve "not modified" revisit records in web archives (WARC, ISO 28500) to their original content.

When a server returns 304, a crawler stores only the headers. The content comes from the latest earlier full response
for the same URL, provided that the validators match. This follows the caching rules in RFC 9111, 3.2 and 4.3.4.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    get,
    inline,
    instr,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    unhex,
    unix_seconds,
    upper,
    when,
    xxhash64,
)

from funnelworks.operators.joins import skew_join
from funnelworks.sources.folders import materialise

# Headers that a 304 response must not update: hop-by-hop headers and those that describe the stored payload.
FIXED_HEADERS = """
    connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection te trailer
    transfer-encoding upgrade content-digest content-encoding content-length content-md5 content-range content-type
""".split()

# Query parameters that track visitors and don't affect the content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

# Responses with more revisits than this are salted to spread the join across tasks.
REVISITS_PER_SALT = 2_000

_URL_PATTERN = r"^<?(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#>]*)([^?#>]*)(?:\?([^#>]*))?"
_END_OF_HEADERS = "\r\n\r\n"


def parse_records(records: DataFrame) -> DataFrame:
    """Parse uncompressed WARC records, one per row, from the binary column `record`.

    The result has `record_id`, `record_type`, `url`, `captured_at`, `profile`, `payload_digest`, the HTTP `status`,
    the HTTP `headers` as an array of (lowercase `name`, `value`) structs, and the `payload` bytes. A record is
    `partial` if the crawler marked it as truncated or segmented, or if it is shorter than its declared length. Null,
    empty and malformed records are kept, with missing fields left null or empty.
    """

    def extract_head(col_name: str) -> Column:
        return substring_index(col(col_name).cast("string"), _END_OF_HEADERS, 1)

    def extract_body(col_name: str, length: Column) -> Column:
        return col(col_name).substr(
            octet_length("head") + len(_END_OF_HEADERS) + 1, length
        )

    def get_field(name: str) -> Column:
        return get_header(col("fields"), name)

    declared_length = get_field("content-length").try_cast("int")
    block_length = coalesce(declared_length, F.length("record"))
    marked_partial = coalesce(
        get_field("warc-truncated"), get_field("warc-segment-number")
    ).isNotNull()
    return (
        records.select("record", extract_head("record").alias("head"))
        .withColumn("fields", _parse_headers(col("head")))
        .select("fields", extract_body("record", block_length).alias("block"))
        .withColumn("head", extract_head("block"))
        .select(
            get_field("warc-record-id").alias("record_id"),
            lower(get_field("warc-type")).alias("record_type"),
            get_field("warc-target-uri").alias("url"),
            get_field("warc-date").try_cast("timestamp").alias("captured_at"),
            get_field("warc-profile").alias("profile"),
            get_field("warc-payload-digest").alias("payload_digest"),
            regexp_extract("head", r"^HTTP/\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            _parse_headers(col("head")).alias("headers"),
            extract_body("block", F.length("block")).alias("payload"),
            (
                marked_partial | (F.length("block") < declared_length).eqNullSafe(True)
            ).alias("partial"),
        )
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header `name` (given in lowercase), or null if it is missing."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme and host are lowercased. Credentials, the default port, the fragment and tracking parameters are
    removed, an empty path becomes "/", and the remaining parameters are sorted. Percent-encoding and the dot segments
    "." and ".." are normalized per RFC 3986, 6.2.2.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = lower(
        concat(coalesce(nullif(scheme, lit("")), lit("http")), lit("://"), host)
    )
    origin = regexp_replace(origin, r"^(?:(http://.*):80|(https://.*):443)$", "$1$2")
    path = _remove_dot_segments(_normalize_percent_encoding(path))
    query = _normalize_percent_encoding(query)
    parameters = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    return when(host != "", concat(origin, path, query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of the server-not-modified profile among records as `parse_records` gives them.

    A row has `record_id`, `url`, `canonical_url`, `captured_at`, the `response_id` and `response_at` of the latest
    strictly earlier full response (status 200, not `partial`) for that canonical address, and an `outcome`:

    - `resolved`: the validators agree. Only then does the row have the response's `payload`, and its `headers` as
      updated by the revisit's, except for `FIXED_HEADERS` and those that the revisit's Connection headers name.
    - `validator_mismatch`: they differ. An older response is never used instead.
    - `unverifiable`: the two records have no kind of validator in common.
    - `no_earlier_response`, also for a revisit without address or time.

    Payload digests decide if both records have one, else entity tags, else the times of last modification.

    Of responses at the same time the greatest `record_id` counts; one without id, address or time is never chosen.
    Repeats of a response count once, and each repeat of a revisit gets its row. Empty and long payloads pass through
    whole. Other columns are ignored, and an empty table gives an empty one.
    """
    is_response = expr(
        "record_type = 'response' AND status = 200 AND NOT partial AND record_id IS NOT NULL"
    )
    is_revisit = expr(
        "record_type = 'revisit' AND profile LIKE '%/revisit/server-not-modified%'"
    )
    metadata = materialise(
        records.select(
            *"record_id record_type url captured_at profile payload_digest status partial".split(),
            coalesce("headers", array()).alias("headers"),
            canonicalize_url(col("url")).alias("canonical_url"),
        )
    )
    revisits = metadata.filter(is_revisit)
    latest_responses = _as_of_join_responses(revisits, metadata.filter(is_response))
    # Use an expression instead of a filter so that Spark doesn't reparse every record for each condition.
    content = struct("headers", "payload_digest", "payload").alias("stored")
    responses = (
        records.select(inline(when(is_response, array(struct("record_id", content)))))
        .groupBy(col("record_id").alias("response_id"))
        .agg(F.max("stored").alias("stored"))
    )
    is_resolved = col("outcome") == "resolved"
    return (
        _join_responses(
            revisits.join(latest_responses, ["canonical_url", "captured_at"], "left"),
            responses,
        )
        .withColumn("outcome", _revisit_outcome())
        .select(
            *"record_id url canonical_url captured_at response_id response_at outcome".split(),
            when(
                is_resolved,
                _merge_headers(coalesce("stored.headers", array()), col("headers")),
            ).alias("headers"),
            when(is_resolved, col("stored.payload")).alias("payload"),
        )
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and "-._~") and uppercase all other escapes."""

    def normalize(token: Column) -> Column:
        is_unreserved = token.rlike(
            "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
        )
        normalized = when(
            is_unreserved, unhex(token.substr(2, 2)).cast("string")
        ).otherwise(upper(token))
        return when(token.startswith("%"), normalized).otherwise(token)

    return array_join(
        transform(
            regexp_extract_all(text, lit("%[0-9A-Fa-f]{2}|%|[^%]+"), 0), normalize
        ),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve "." and ".." segments in an empty or absolute path, never going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    terminated_path = regexp_replace(path, r"/\.\.?$", "$0/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def _parse_headers(head: Column) -> Column:
    unfolded = regexp_replace(head, r"\r\n[ \t]+", " ")
    lines = regexp_extract_all(unfolded, lit(r"\r\n([^:\r\n]+:[^\r\n]*)"), 1)

    def parse_line(line: Column) -> Column:
        value = btrim(line.substr(instr(line, ":") + 1, F.length(line)), lit(" \t"))
        return struct(
            lower(trim(substring_index(line, ":", 1))).alias("name"),
            value.alias("value"),
        )

    return transform(lines, parse_line)


def _as_of_join_responses(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the `response_id` and `response_at` of the latest earlier response for each URL and capture time.

    Records are aggregated to one row per URL and timestamp. Each window partition holds either one hour of a URL or
    one row per hour, so a frequently captured URL is spread across many tasks.
    """
    response = struct(
        col("captured_at").alias("response_at"), col("record_id").alias("response_id")
    )
    captures = (
        responses.select("canonical_url", "captured_at", response.alias("response"))
        .unionByName(
            revisits.select("canonical_url", "captured_at"), allowMissingColumns=True
        )
        .dropna(subset=["canonical_url", "captured_at"])
        .groupBy("canonical_url", "captured_at")
        .agg(F.max("response").alias("response"))
        .withColumn("hour", floor(unix_seconds("captured_at") / 3600))
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    cross_hour_window = (
        Window.partitionBy("canonical_url").orderBy("hour").rowsBetween(*preceding_rows)
    )
    within_hour_window = (
        Window.partitionBy("canonical_url", "hour")
        .orderBy("captured_at")
        .rowsBetween(*preceding_rows)
    )
    hourly_responses = (
        captures.groupBy("canonical_url", "hour")
        .agg(F.max("response").alias("response"))
        .select(
            "canonical_url",
            "hour",
            F.max("response").over(cross_hour_window).alias("carried"),
        )
    )
    return (
        captures.join(hourly_responses, ["canonical_url", "hour"])
        .withColumn(
            "latest", coalesce(F.max("response").over(within_hour_window), "carried")
        )
        .select("canonical_url", "captured_at", "latest.*")
    )


def _join_responses(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join on `response_id`, salting hot keys. Only hot responses are reshuffled, once per salt."""
    # Row ids distinguish duplicate revisits. Materialize them so that they stay stable across task retries.
    revisits = materialise(revisits.withColumn("row_no", monotonically_increasing_id()))
    salt_counts = revisits.dropna(subset="response_id").groupBy("response_id")
    salt_counts = materialise(
        salt_counts.agg(ceil(count("*") / REVISITS_PER_SALT).alias("n_salts"))
    )
    matched_revisits = skew_join(revisits, salt_counts, "response_id", "n_salts")
    salts = expr("explode(sequence(0, n_salts - 1))")
    hot_responses = responses.join(
        salt_counts.filter("n_salts > 1"), "response_id"
    ).withColumn("salt", salts)
    salted_revisits = matched_revisits.filter("n_salts > 1").withColumn(
        "salt", pmod(xxhash64("row_no"), "n_salts")
    )
    return (
        matched_revisits.filter("n_salts = 1")
        .join(responses, "response_id")
        .unionByName(
            salted_revisits.join(
                hot_responses, ["response_id", "n_salts", "salt"]
            ).drop("salt")
        )
        .unionByName(revisits.filter("response_id IS NULL"), allowMissingColumns=True)
    )


def _revisit_outcome() -> Column:
    etag, stored_etag = (
        get_header(col(col_name), "etag") for col_name in ("headers", "stored.headers")
    )
    # A strong ETag matches only the same strong ETag. A weak ETag matches the same value, weak or strong.
    same_etag = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    same_mtime = get_header(col("headers"), "last-modified") == get_header(
        col("stored.headers"), "last-modified"
    )
    validators_match = coalesce(
        lower("payload_digest") == lower("stored.payload_digest"), same_etag, same_mtime
    )
    return (
        when(col("response_id").isNull(), "no_earlier_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "validator_mismatch")
        .otherwise("unverifiable")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    connection = array_join(
        F.filter(revisit_headers, lambda h: h["name"] == "connection")["value"], ","
    )
    excluded_names = concat(lit(FIXED_HEADERS), split(lower(connection), r"\s*,\s*"))
    updates = F.filter(
        revisit_headers, lambda h: ~array_contains(excluded_names, h["name"])
    )
    return concat(
        F.filter(stored_headers, lambda h: ~array_contains(updates["name"], h["name"])),
        updates,
    )
