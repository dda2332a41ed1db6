"""Building small corpora. All texts here are made up for the tests, the junk and the damaged ones too."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from funnelworks.definitions import definition

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row doc drops digest owner lines dropped line_nos size draw copies epochs target weight col score quality
    kept label block blocks words start length ids shard fingerprint a.b
""".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate random text that shares no word 5-gram with text from another seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vö zé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions in `text`."""
    suffix = "-".join(map(str, positions))
    return " ".join(
        f"new{suffix}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> tuple:
    """Build a row of the documents table."""
    return doc_id, text, source and "en", source, None if text is None else len(text)


EDGE_CASE_DOCUMENTS = [
    make_document(None, generate_text(1)),
    make_document(-(2**63), generate_text(1), None),
    make_document(-1, None),
    make_document(0, "", None),
    make_document(1, " \t\n\x0b\x0c\r\n"),
    make_document(2, generate_text(1).upper(), "Books"),
    make_document(
        3,
        f"{generate_text(2)}\n  Share this page now\t\r\nshort\nShare this page now",
        "books",
    ),
    make_document(4, f"SHARE THIS PAGE NOW\nshort\n{generate_text(3)}\n", "é"),
    *[make_document(5, f"{generate_text(2)} Apache\nLicense; cc-BY cc by")] * 3,
    make_document(6, "\n".join(generate_text(100 + line, 400) for line in range(50))),
    make_document(7, "x" * 70_000, "books"),
    make_document(8, "🚀 İK ß́ \x00 ~ <|endoftext|> it's a~ 12", ""),
    make_document(9, "one two"),
    make_document(10, "One \n two"),
    make_document(11, None, "silent"),
    make_document(2**63 - 1, generate_text(1).replace("ka", "KA")),
]
EDGE_CASE_LABELS = [
    (None, 1, 0),
    (-1, 0, None),
    (0, None, 0),
    (2, 0, 0),
    (3, 1, 0),
    *[(5, 1, 0)] * 2,
    (6, 1, 1),
    (99, 0, 0),
]


def write_corpus(corpus_dir: Path, documents: list[tuple], labels: list[tuple]) -> str:
    """Write the documents and labels as Parquet files in `corpus_dir` and return its path."""
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ):
        pq.write_table(_to_arrow_table(rows, schema), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_document_rows(corpus_dir: str) -> list[dict]:
    """Read the documents that have a non-null ID, replacing null texts with empty strings."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return [
        row | {"text": row["text"] or ""} for row in rows if row["doc_id"] is not None
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from tuples of `make_document` arguments, adding all `CONFLICTING_COLUMNS`."""
    docs = spark.createDataFrame(
        _to_arrow_table([make_document(*row) for row in rows], DOCUMENTS_SCHEMA)
    ).coalesce(2)
    return docs.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def run_sql_definition(name: str, corpus_dir: str) -> pa.Table:
    """Run the named SQL definition against a corpus in DuckDB and return the result."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        return conn.sql(definition(name)).to_arrow_table()


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
