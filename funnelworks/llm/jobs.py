"""Jobs that run the corpus operators. Each takes a SparkSession and a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from funnelworks.llm.balanced_packing import pack_by_cost
from funnelworks.llm.corpus import read_corpus, word_count
from funnelworks.llm.digest_index import DigestIndex, LevelledIndex
from funnelworks.llm.exact_dedup import find_exact_duplicates
from funnelworks.llm.licenses import scan_licenses
from funnelworks.llm.line_dedup import drop_repeated_lines
from funnelworks.llm.mixing import Mixer, assign_cyclic_weights, plain_text_score
from funnelworks.llm.near_dedup import cluster_near_duplicates
from funnelworks.llm.quality import QualityModel, fit_quality_model
from funnelworks.llm.token_matrices import write_token_matrices
from funnelworks.llm.tokens import Vocabulary
from funnelworks.llm.warc import parse_records, resolve_revisits
from funnelworks.llm.winnowing import WINDOW_SIZE, KGRAM_SIZE, fingerprint_documents
from funnelworks.sources.folders import make_temp_path

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses it mentions (`base_labels`), plus those it quotes (`labels`).

    `n_base` is the mention count, and `first_word` and `last_word` are the start positions of the first and last
    mentions. `score` is the highest template containment in any one block, or 0 if none reaches the threshold.
    """
    return scan_licenses(read_corpus(spark, source)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(mentions.label, matches.label)), ',') AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
    )


def token_matrices(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    tokenizer: str = TOKENIZER,
    end_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Write the corpus to `target` as packed sequences of token ids, ready for a training data loader."""
    target = target or make_temp_path(spark, "token-matrices")
    return write_token_matrices(
        read_corpus(spark, source), target, Vocabulary(tokenizer, end_id)
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix with fixed source weights."""
    mixer, quotas = build_default_mix(read_corpus(spark, source))
    return mixer.plan(quotas)


def line_dedup(
    spark: SparkSession, source: str, *, index: str | None = None, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across documents, and return each one's dropped line count and a digest of its remaining text.

    `index` is the directory of the line index that persists across incremental loads; if omitted, a new one is created.
    """
    deduped = drop_repeated_lines(
        read_corpus(spark, source), LevelledIndex(spark, index), batches=batches
    )
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def fingerprints(
    spark: SparkSession, source: str, *, k: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Compute each document's winnowing fingerprints (hashes and positions) for detecting shared passages."""
    return fingerprint_documents(read_corpus(spark, source), k, window)


def quality_scores(
    spark: SparkSession, source: str, *, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Score each document's quality. One fifth is flagged `held_out` and excluded from training to measure accuracy."""
    docs = read_corpus(spark, source)
    scores = fit_default_quality_model(
        docs, read_corpus(spark, source, "labels")
    ).score(docs)
    predicted = (col("score") >= min_score).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_dedup(
    spark: SparkSession, source: str, *, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingle similarity, and mark one per cluster as kept."""
    return cluster_near_duplicates(read_corpus(spark, source), threshold)


def revisit_contents(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the headers and content of "not modified" revisit records in the raw WARC `records` table."""
    return resolve_revisits(parse_records(read_corpus(spark, source, "records")))


def balanced_packing(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = TOKENIZER,
    end_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Pack the corpus into cost-balanced sequences of 2048 tokens, with a checksum of each chunk's token ids."""
    chunks = pack_by_cost(read_corpus(spark, source), Vocabulary(tokenizer, end_id))
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def exact_dedup(
    spark: SparkSession, source: str, *, index: str | None = None, batches: int = 3
) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates.

    `index` is the directory of the text index that persists across incremental loads; if omitted, a new one is created.
    """
    return find_exact_duplicates(
        read_corpus(spark, source), DigestIndex(spark, index), batches
    )


def fit_default_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model on all labels except the 20% holdout set."""
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def build_default_mix(docs: DataFrame) -> tuple[Mixer, DataFrame]:
    """Return a mixer that measures size in words and prioritizes plain prose, and its quotas for `SOURCE_WEIGHTS`."""
    mixer = Mixer(
        docs, size=word_count(col("text")), quality=plain_text_score(col("text"))
    )
    return mixer, mixer.quotas(assign_cyclic_weights(mixer.sources, SOURCE_WEIGHTS))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
