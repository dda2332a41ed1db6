"""Cross-document line deduplication, backed by an index of line hashes stored as levelled sorted runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_set,
    expr,
    length,
    lit,
    md5,
    posexplode,
    split,
    substring,
    unhex,
)

from funnelworks.llm.corpus import (
    WHITE_SPACE,
    ascii_lower,
    split_by_id_range,
    select_doc_texts,
)
from funnelworks.llm.digest_index import LevelledIndex
from funnelworks.sources.folders import materialise


def drop_repeated_lines(
    docs: DataFrame, index: LevelledIndex, min_length: int = 10, batches: int = 1
) -> DataFrame:
    """Add the documents' lines to `index` and remove from each `text` the lines owned by another document.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key of at least `min_length` code points is owned by the document recorded in the index or, if it is
    new, by the smallest `doc_id` that contains it. The owner keeps every occurrence, and shorter lines are always
    kept. Keys are compared by 128-bit hash. Documents are indexed in `batches` ascending id ranges, each committed
    separately; the number of batches doesn't affect the result.

    Input columns are preserved. `n_lines` (before deduplication) and `n_dropped` are added, replacing any columns
    with those names. A null text counts as one empty line, a text that loses every line becomes empty, and long texts
    are not truncated. Duplicate rows count as one document and each get the same result. Repeating a call is
    idempotent, and empty input leaves the index unchanged.
    """
    line_hashes = materialise(_hash_lines(select_doc_texts(docs), min_length))
    for batch in split_by_id_range(line_hashes, batches):
        index.add(batch.groupBy("digest").agg(F.min("doc_id").alias("owner")))
    owners = index.with_owners(line_hashes.select("digest").distinct()).selectExpr(
        "struct(digest, owner) AS claim"
    )
    # Use (digest, document) as a composite join key to avoid skew from lines that appear in many documents.
    occurrences = line_hashes.selectExpr(
        "struct(digest, doc_id AS owner) AS claim", "line_no"
    )
    lines_to_drop = materialise(
        occurrences.join(owners, "claim", "left_anti")
        .groupBy(col("claim.owner").alias("doc_id"))
        .agg(collect_set("line_no").alias("line_nos"))
    )
    return _remove_lines(docs, lines_to_drop)


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    return (
        texts.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length(substring("line", 1, min_length)) >= min_length)
        .select(
            "doc_id", "line_no", unhex(md5(ascii_lower(col("line")))).alias("digest")
        )
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    # Use a shuffle hash join to avoid sorting the texts.
    joined = (
        docs.filter("doc_id IS NOT NULL")
        .alias("doc")
        .join(
            lines_to_drop.hint("shuffle_hash").alias("drops"),
            expr("doc.doc_id = drops.doc_id"),
            "left",
        )
        .selectExpr(
            "struct(doc.*) AS row",
            r"split(coalesce(doc.text, ''), '\n') AS lines",
            "coalesce(drops.line_nos, array()) AS dropped",
        )
    )
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    columns = {name.lower(): col("row")[name].alias(name) for name in docs.columns} | {
        "text": array_join(expr(retained_lines_sql), "\n").alias("text"),
        "n_lines": expr("bigint(size(lines)) AS n_lines"),
        "n_dropped": expr("bigint(size(dropped)) AS n_dropped"),
    }
    return joined.select(*columns.values())
