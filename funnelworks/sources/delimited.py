r"""Read and write TSV exports with a header, preserving string values exactly.

Strings are backslash-escaped, as in database exports, and null is `\N`. Every record is therefore a single
line, which keeps large files splittable across tasks, unlike files with quoted line breaks.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, isnull, lit, replace

CORRUPT_RECORD_COLUMN = "broken_line"

_CSV_OPTIONS = {
    "header": True,
    "sep": "\t",
    "escape": '"',
    "nullValue": r"\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}
_BACKSLASH = "\\"
_BACKSLASH_PLACEHOLDER = r"\/"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write a DataFrame as TSV to a directory that must not already exist."""
    _transform_string_columns(df, _escape).write.options(**_CSV_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a TSV export. Lines that don't match the schema are preserved verbatim in `CORRUPT_RECORD_COLUMN`."""
    reader = spark.read.schema(f"{schema}, {CORRUPT_RECORD_COLUMN} string").options(
        **_CSV_OPTIONS
    )
    return _transform_string_columns(
        reader.csv(path, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN), _unescape
    )


def has_unparseable_value(df: DataFrame) -> Column:
    """Flag `read_delimited` rows with a value that failed to parse as its type, rather than just a wrong field count."""
    columns = df.drop(CORRUPT_RECORD_COLUMN).columns
    raw_values = from_csv(
        CORRUPT_RECORD_COLUMN,
        ", ".join(f"{name} string" for name in columns),
        _CSV_OPTIONS,
    )
    parse_failures = [
        isnull(name) & raw_values[name].isNotNull()
        for name, dtype in df.dtypes
        if dtype != "string"
    ]
    return reduce(or_, parse_failures, lit(False))


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name != CORRUPT_RECORD_COLUMN
    ]
    return df.withColumns({name: transform(col(name)) for name in string_columns})


def _escape(text: Column) -> Column:
    return _apply_replacements(text, [(_BACKSLASH, 2 * _BACKSLASH), *_ESCAPES.items()])


def _unescape(text: Column) -> Column:
    # Replace escaped backslashes with a placeholder first, so the second backslash can't start another escape sequence.
    unescapes = [(escape, character) for character, escape in _ESCAPES.items()]
    return _apply_replacements(
        text,
        [
            (2 * _BACKSLASH, _BACKSLASH_PLACEHOLDER),
            *unescapes,
            (_BACKSLASH_PLACEHOLDER, _BACKSLASH),
        ],
    )


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
