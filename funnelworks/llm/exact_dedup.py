"""Exact text deduplication against a persistent digest index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from funnelworks.llm.corpus import ascii_lower, split_by_id_range, select_doc_texts
from funnelworks.llm.digest_index import DigestIndex
from funnelworks.operators.joins import skew_join
from funnelworks.sources.folders import materialise


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, batches: int = 1
) -> DataFrame:
    """Add new documents to the index and map each one to the canonical document of its duplicate group.

    Texts are duplicates if they are identical after ASCII lowercasing. The canonical document is the one already
    indexed, or otherwise the one with the largest `doc_id`. Documents are indexed in `batches` id ranges, highest
    first; each is committed separately, and the batch count does not affect the result. Texts are read once and
    never shuffled.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size` (the number of input rows with this text),
    `kept` and `text_sha256`. Null and empty texts are equal, and long texts are hashed in full. Duplicate rows are
    each counted and get the same result. The call is idempotent, and empty input leaves the index unchanged.
    """
    digest = unhex(sha2(ascii_lower(col("text")), 256))
    digests = materialise(
        select_doc_texts(docs).select("doc_id", digest.alias("digest"))
    )
    for batch in reversed(split_by_id_range(digests, batches)):
        index.add(batch.groupBy("digest").agg(F.max("doc_id").alias("owner")))
    groups = index.with_owners(
        digests.groupBy("digest").agg(count("*").alias("group_size"))
    )
    return skew_join(digests, groups, "digest", "group_size").selectExpr(
        "doc_id",
        "owner AS keep_id",
        "group_size",
        "doc_id = owner AS kept",
        "lower(hex(digest)) AS text_sha256",
    )
