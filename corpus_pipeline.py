"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
preserves the document schema.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from funnelworks.llm.balanced_packing import pack_by_cost
from funnelworks.llm.corpus import read_corpus
from funnelworks.llm.digest_index import LevelledIndex
from funnelworks.llm.jobs import (
    EOS_TOKEN_ID,
    MIN_QUALITY,
    TOKENIZER,
    build_default_mix,
    fit_default_quality_model,
)
from funnelworks.llm.line_dedup import drop_repeated_lines
from funnelworks.llm.near_dedup import drop_near_duplicates
from funnelworks.llm.tokens import Vocabulary
from funnelworks.session import build_session
from funnelworks.sources.folders import Folder, make_temp_path, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the corpus labels and drop low-scoring documents.

    Null and empty texts are scored normally. Duplicate rows are kept or dropped together. Without labels, all
    documents are kept.
    """
    return fit_default_quality_model(
        docs, read_corpus(spark, sf_dir, "labels")
    ).keep_good(docs, MIN_QUALITY)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document that contains it, and recompute `n_chars`.

    Documents that become blank are dropped. All other rows are kept, including duplicates; null text becomes empty.
    """
    deduped = drop_repeated_lines(docs, LevelledIndex(spark), batches=2).filter(
        r"n_dropped = 0 OR text RLIKE r'\S'"
    )
    return deduped.selectExpr(
        "doc_id", "text", "lang", "source", "bigint(length(text)) AS n_chars"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by five-word shingle similarity (threshold 0.8) and keep the smallest id per cluster.

    Texts with no words never match and are always kept. Duplicate rows count as one document and are kept or
    dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times with its original id.

    Null is treated as a separate source, null text has zero words, and duplicate rows are counted individually.
    """
    mixer, quotas = build_default_mix(docs)
    return mixer.mix(quotas)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into cost-balanced sequences; return one row per chunk with its token ids.

    Null or empty text yields only the EOS token. Long texts are split without truncation.
    """
    return pack_by_cost(docs, Vocabulary(TOKENIZER, EOS_TOKEN_ID)).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, work: str | None = None) -> DataFrame:
    """Run all stages on the corpus, each reading the previous stage's Parquet output.

    Stage outputs are checkpointed to `work`, which defaults to a new path in the shared directory. Pass the `work`
    of an earlier run on the same, unchanged corpus to resume after its last completed stage. Checkpoints from a
    different corpus directory raise ValueError.

    Rows with a null `doc_id` are dropped, and empty input produces no sequences.
    """
    work_dir = Folder(spark, work or make_temp_path(spark, "pipeline"))
    source_uri = Folder(spark, sf_dir).uri
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not work_dir.has(f"{name}.json"):
            stage_dir = work_dir.fresh_name(f"{name}-")
            with scratch_folder(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{work_dir.path}/{stage_dir}")
            work_dir.publish_text(
                f"{name}.json", json.dumps({"source": source_uri, "folder": stage_dir})
            )
        checkpoint = json.loads(work_dir.read_text(f"{name}.json"))
        if checkpoint["source"] != source_uri:
            raise ValueError(
                f"{work_dir.path} holds the results for {checkpoint['source']}"
            )
        docs = spark.read.parquet(f"{work_dir.path}/{checkpoint['folder']}")
    return docs


def main() -> None:
    """Run the pipeline from the command line, deleting intermediate results unless `--work` is set."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--work",
        help="shared folder that keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_folder(spark):
        run(spark, args.source, work=args.work).write.parquet(args.output)


if __name__ == "__main__":
    main()
