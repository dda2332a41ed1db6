"""Corpus table schemas, and the expressions and joins shared by several operators."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

from funnelworks.sources.folders import materialise

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "records": "record binary",
}

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Maximum number of ids to broadcast (32 MB of 64-bit values).
BROADCAST_IDS = 4_000_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    """Read a table from the Parquet file or directory `<source>/<table>.parquet`."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures a limit.

    Spark's default suits narrow rows. Text batches of that size use hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def map_texts(texts: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow` to a DataFrame with a `text` column, using size-limited batches."""
    limit_arrow_batch_bytes(texts.sparkSession)
    return texts.mapInArrow(func, schema)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII input uses the equivalent but much faster built-in `lower`."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, uppercase, uppercase.lower())
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace; return 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def filter_by_ids(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Semi-join `docs` with `ids` on `doc_id`, or anti-join if `keep=False`.

    Up to `BROADCAST_IDS` ids are broadcast to avoid shuffling the texts; larger sets use a shuffle hash join.
    """
    ids = materialise(ids.select("doc_id"))
    ids = ids.hint("broadcast" if ids.count() <= BROADCAST_IDS else "shuffle_hash")
    return docs.filter("doc_id IS NOT NULL").join(
        ids, docs["doc_id"] == ids["doc_id"], "semi" if keep else "anti"
    )


def split_by_id_range(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into at most `num_batches` equal-width `doc_id` ranges, in ascending order."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    min_id, max_id = df.agg(F.min("doc_id"), F.max("doc_id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id - min_id + 1) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        df.filter(col("doc_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
