"""Near-duplicate clustering: LSH on banded SetSketches generates candidates, and full shingle sets verify them.

Document pairs are never materialised as rows. Identical shingle sets are deduplicated first. Documents that share an
LSH bucket are then grouped into coarse clusters (families), split into blocks of bounded size, and compared inside
tasks in two phases:

1. Within-block: each block is compared with itself and with its family's most central document, the anchor. This
   resolves a typical group in one task, and a very large group of near-identical documents in linear time.
2. Cross-block: every pair of blocks that shares a bucket and isn't already known to be in one cluster is compared.
   Only the smaller block's documents in a shared bucket are sent to the larger block (the host), which processes the
   probe documents from all its paired blocks together. This avoids replicating a large family once for each small
   family that overlaps it.

Families and anchors are only an optimization: phase 2 covers every candidate pair that phase 1 left unresolved.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    explode,
    expr,
    pmod,
    struct,
    when,
    xxhash64,
)

from funnelworks.functions.columns import named_exprs
from funnelworks.llm.corpus import filter_by_ids, select_doc_texts, map_texts
from funnelworks.llm.set_sketch import (
    min_collision_probability,
    estimate_similarity,
    build_sketches,
)
from funnelworks.llm.words import TokenizedTexts, iter_text_chunks
from funnelworks.operators.components import connected_components
from funnelworks.operators.joins import skew_join
from funnelworks.sources.folders import materialise

# Eight one-byte registers per LSH band, so each band fits in one 64-bit integer.
_BAND_SIZE = 8
# Skip exact verification when a candidate's estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6
# Per-document overhead added to the shingle count, so that blocks of short documents are bounded too.
_ROW_WEIGHT = 400


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    miss_rate: float = 1e-5,
    block_shingles: int = 600_000,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Two documents match if the Jaccard similarity of their word shingle sets is at least `threshold`. `component_id`
    is the smallest id in a connected component of matches, and that document is marked `kept`. Words are split on
    ASCII whitespace and compared ignoring ASCII case; shingles are compared by 64-bit hash.

    The number of bands is chosen so that LSH misses a pair at the threshold with probability below `miss_rate`, and
    more similar pairs far less often. A task holds two blocks of about `block_shingles` shingles each, regardless of
    cluster size.

    A text with fewer than `shingle_size` words forms one shingle. Null texts and texts without words match nothing.
    Long texts are not truncated. Duplicate rows each get the same result, and empty input produces empty output.
    """
    matcher = _SimilarityMatcher(threshold, shingle_size, miss_rate)
    texts = select_doc_texts(docs)
    sketches = materialise(
        map_texts(
            texts,
            matcher.sketches,
            "doc_id bigint, n_shingles bigint, digest binary, registers binary",
        )
    )
    originals = materialise(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(*named_exprs(doc_id="min(doc_id)", n_rows="count(*)"))
    )
    doc_buckets = materialise(
        _group_buckets_by_doc(_find_shared_buckets(originals, matcher.n_bands))
    )
    members = materialise(
        _families(doc_buckets.drop("buckets"), originals, block_shingles)
    )
    contents = materialise(
        filter_by_ids(texts, members).join(
            originals.select("doc_id", "registers"), "doc_id"
        )
    )
    labelled = materialise(
        _label_within_blocks(members, contents, matcher, block_shingles)
    )
    components = connected_components(
        _find_cross_block_edges(
            _assign_comparison_tasks(labelled, doc_buckets, block_shingles),
            contents,
            matcher,
        )
    )
    roots = labelled.join(components.toDF("label", "root"), "label", "left")
    return _assign_component_ids(
        sketches, originals, roots.selectExpr("doc_id", "coalesce(root, label) AS root")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Return the rows, with all columns, of the document that `cluster_near_duplicates` keeps from each cluster."""
    clusters = cluster_near_duplicates(docs, threshold, shingle_size)
    return filter_by_ids(docs, clusters.filter("NOT kept"), keep=False)


class _SimilarityMatcher:
    """Holds the match criteria and the sketching and comparison logic that runs on executors."""

    def __init__(self, threshold: float, shingle_words: int, miss_rate: float):
        if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words > 0):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < miss_rate < 1 and shingle_words > 0"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        band_collision_prob = min(
            min_collision_probability(threshold) ** _BAND_SIZE, 0.5
        )
        self.n_bands = math.ceil(math.log(miss_rate, 1 - band_collision_prob))
        variance = max(threshold * (1 - threshold), 0.1) / (_BAND_SIZE * self.n_bands)
        self.least_estimate = threshold - _STANDARD_ERRORS * math.sqrt(variance)

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the size, 128-bit digest and sketch registers of each text's shingle set."""
        for chunk in iter_text_chunks(batches):
            shingle_sets = TokenizedTexts(chunk["text"]).shingle_sets(
                self.shingle_words
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "registers": [
                        row.tobytes()
                        for row in build_sketches(
                            shingle_sets, _BAND_SIZE * self.n_bands
                        )
                    ],
                }
            )

    def label_block(self, block: pa.Table) -> pa.Table:
        """Label each document with the id of the most central document in its component within the block."""
        block = block.sort_by([("centrality", "descending"), ("doc_id", "descending")])
        row_indices = np.arange(len(block))
        roots = self._merged(
            block, classes=row_indices.copy(), first_partners=row_indices + 1
        )
        return pa.table(
            {"doc_id": block["doc_id"], "label": block["doc_id"].take(roots)}
        )

    def link_blocks(self, blocks: pa.Table) -> pa.Table:
        """Return a spanning forest of the labels connected by matches between a host block and its probe documents.

        If there are no probe documents, the block is compared with itself.
        """
        blocks = blocks.sort_by(
            [("is_host", "ascending"), ("centrality", "descending")]
        )
        is_host = blocks["is_host"].to_numpy()
        is_self_join = is_host[0] == is_host[-1]
        candidate_starts = (
            np.arange(1, len(is_host) + 1)
            if is_self_join
            else np.searchsorted(is_host, is_host, "right")
        )
        labels, first_rows, cluster_ids = np.unique(
            blocks["label"].to_numpy(), return_index=True, return_inverse=True
        )
        roots = labels[self._merged(blocks, cluster_ids, candidate_starts)[first_rows]]
        return pa.table({"a": labels, "b": roots}).filter(labels != roots)

    def _merged(
        self, docs: pa.Table, classes: np.ndarray, first_partners: np.ndarray
    ) -> np.ndarray:
        """Merge the cluster ids (`classes`) of matching rows in place, keeping the smallest id.

        Row `i` is compared with the rows from index `first_partners[i]` onwards.
        """
        shingle_sets = TokenizedTexts(docs["text"]).shingle_sets(self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        shingle_sets, shingle_mask = np.split(
            shingle_ids, np.cumsum(sizes)[:-1]
        ), np.zeros(len(vocabulary), bool)
        registers = np.frombuffer(
            b"".join(docs["registers"].to_pylist()), np.uint8
        ).reshape(len(docs), -1)
        bands = registers.view(np.uint64)
        for row in np.flatnonzero(sizes):
            start = first_partners[row]
            candidates = start + np.flatnonzero(
                (classes[start:] != classes[row]) & (sizes[start:] > 0)
            )
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            if len(candidates):
                estimates = estimate_similarity(
                    registers[row], sizes[row], registers[candidates], sizes[candidates]
                )
                candidates = candidates[estimates >= self.least_estimate]
            if len(candidates):
                shingle_mask[shingle_sets[row]] = True
                hits = shingle_mask[
                    np.concatenate(
                        [shingle_sets[candidate] for candidate in candidates]
                    )
                ]
                shingle_mask[shingle_sets[row]] = False
                intersection = np.add.reduceat(
                    hits,
                    np.cumsum(sizes[candidates]) - sizes[candidates],
                    dtype=np.int64,
                )
                union = sizes[row] + sizes[candidates] - intersection
                matches = candidates[
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator
                ]
                ids_to_merge = classes[np.append(matches, row)]
                classes[np.isin(classes, ids_to_merge)] = ids_to_merge.min()
        return classes


def _find_shared_buckets(originals: DataFrame, n_bands: int) -> DataFrame:
    """Return one row per document and non-singleton LSH bucket, with the bucket's size and one member as `pivot`."""
    keys = ", ".join(
        f"xxhash64({band}, substring(registers, {band * _BAND_SIZE + 1}, {_BAND_SIZE}))"
        for band in range(n_bands)
    )
    banded = originals.selectExpr("doc_id", f"explode(array({keys})) AS bucket")
    bucket_stats = banded.groupBy("bucket").agg(
        *named_exprs(n_members="count(*)", pivot="min_by(doc_id, xxhash64(doc_id))")
    )
    return skew_join(
        banded, bucket_stats.filter("n_members > 1"), "bucket", "n_members"
    )


def _group_buckets_by_doc(buckets: DataFrame) -> DataFrame:
    """Return each document's shared `buckets` (at most one per band), lowest-hash pivot (`home`) and `centrality`."""
    return buckets.groupBy("doc_id").agg(
        *named_exprs(
            buckets="collect_list(bucket)",
            home="min_by(pivot, xxhash64(pivot))",
            centrality="sum(n_members)",
        )
    )


def _families(homes: DataFrame, originals: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document a `family` by following `home` for two hops, and add the family's `anchor` and `n_parts`."""
    members = materialise(
        homes.join(homes.selectExpr("doc_id AS home", "home AS family"), "home")
        .join(
            originals.selectExpr("doc_id", f"n_shingles + {_ROW_WEIGHT} AS weight"),
            "doc_id",
        )
        .drop("home")
    )
    family_stats = members.groupBy("family").agg(
        *named_exprs(
            anchor="max(struct(centrality, doc_id)).doc_id",
            n_parts=f"ceil(sum(weight) / {block_shingles})",
        )
    )
    return skew_join(members, family_stats, "family", "n_parts")


def _hash_partition_id(n_partitions_col: str) -> Column:
    return pmod(xxhash64("doc_id", "family"), n_partitions_col)


def _label_within_blocks(
    members: DataFrame,
    contents: DataFrame,
    matcher: _SimilarityMatcher,
    block_shingles: int,
) -> DataFrame:
    """Run phase 1, adding each document's `label` and whether that label is the anchor's (`settled`).

    Each document is also assigned a new `block`, whose members have the same `family` and `settled` values.
    """
    part_ids = when(
        expr("doc_id = anchor"), expr("sequence(0, n_parts - 1)")
    ).otherwise(array(_hash_partition_id("n_parts")))
    labels = (
        members.join(contents, "doc_id")
        .select(
            "family",
            explode(part_ids).alias("part"),
            "doc_id",
            "centrality",
            "text",
            "registers",
        )
        .groupBy("family", "part")
        .applyInArrow(
            lambda block: matcher.label_block(block), "doc_id bigint, label bigint"
        )
        .distinct()
    )
    labelled = materialise(
        members.join(labels, "doc_id").selectExpr(
            "*", "label = anchor AS settled", "xxhash64(family, settled) AS side"
        )
    )
    block_counts = labelled.groupBy("side").agg(
        ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    )
    block_id = xxhash64("side", _hash_partition_id("n_blocks"))
    return skew_join(labelled, block_counts, "side", "n_blocks").withColumn(
        "block", block_id
    )


def _find_candidate_block_pairs(block_members: DataFrame) -> DataFrame:
    """Return the block pairs that may contain a match not found in phase 1, with their `shared` buckets.

    The larger block by weight is `host` and the other is `block`. A block that needs a self-comparison is its own host.
    """
    # Near duplicates share most of their buckets, so deduplicate the buckets within each block before exploding.
    block_buckets = (
        block_members.groupBy("block", "family", "n_parts", "settled")
        .agg(
            *named_exprs(
                buckets="array_distinct(flatten(collect_list(buckets)))",
                weight="sum(weight)",
            )
        )
        .selectExpr(
            "explode(buckets) AS bucket",
            "struct(weight, block) AS rank",
            "family",
            "n_parts",
            "settled",
        )
    )
    largest_family = F.max(struct("n_parts", "family")).over(
        Window.partitionBy("bucket")
    )["family"]
    # Exclude the `settled` blocks of each bucket's largest family from one side, so the join never pairs them up.
    unresolved = block_buckets.withColumn("largest", largest_family).filter(
        "NOT (settled AND family = largest)"
    )
    return (
        unresolved.alias("x")
        .join(block_buckets.alias("y"), "bucket")
        .filter(
            "x.family <> y.family OR (x.n_parts > 1 AND NOT (x.settled AND y.settled))"
        )
        .groupBy(
            *named_exprs(
                host="greatest(x.rank, y.rank).block",
                block="least(x.rank, y.rank).block",
            )
        )
        .agg(*named_exprs(shared="collect_set(bucket)"))
    )


def _assign_comparison_tasks(
    labelled: DataFrame, homes: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign documents to phase 2 tasks: each (`host`, `turn`) gets the host block and about one block of probes.

    A document only probes blocks with which it shares a bucket itself. Turn -1 compares a host with itself.
    """
    block_members = materialise(
        labelled.join(homes.select("doc_id", "buckets"), "doc_id")
    )
    block_pairs = materialise(_find_candidate_block_pairs(block_members))
    columns = ["doc_id", "label", "centrality"]
    probes = (
        block_pairs.filter("host <> block")
        .join(block_members, "block")
        .filter("arrays_overlap(buckets, shared)")
    )
    probes = materialise(probes.select("host", "weight", *columns))
    task_counts = probes.groupBy("host").agg(
        *named_exprs(n_turns=f"ceil(sum(weight) / {block_shingles})")
    )
    tasks = task_counts.selectExpr("host", "explode(sequence(0, n_turns - 1)) AS turn")
    tasks = tasks.union(block_pairs.filter("host = block").selectExpr("host", "-1"))
    return (
        skew_join(probes, task_counts, "host", "n_turns")
        .selectExpr(
            "host",
            "pmod(xxhash64(doc_id, host), n_turns) AS turn",
            "false AS is_host",
            *columns,
        )
        .union(
            tasks.join(labelled, expr("host = block")).selectExpr(
                "host", "turn", "true", *columns
            )
        )
    )


def _find_cross_block_edges(
    task_assignments: DataFrame, contents: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Run phase 2, returning edges (`a`, `b`) between the labels of matching documents in each task."""
    return (
        task_assignments.join(contents, "doc_id")
        .groupBy("host", "turn")
        .applyInArrow(
            lambda task_docs: matcher.link_blocks(task_docs), "a bigint, b bigint"
        )
    )


def _assign_component_ids(
    sketches: DataFrame, originals: DataFrame, roots: DataFrame
) -> DataFrame:
    """Use the smallest id under each `root` as `component_id`, and propagate it to all rows with the same shingles."""
    with_roots = originals.drop("registers").join(roots, "doc_id", "left")
    with_roots = materialise(with_roots.withColumn("root", coalesce("root", "doc_id")))
    components = with_roots.groupBy("root").agg(
        *named_exprs(component_id="min(doc_id)", n_originals="count(*)")
    )
    component_by_digest = skew_join(
        with_roots, components, "root", "n_originals"
    ).select("digest", "n_rows", "component_id")
    return (
        skew_join(
            sketches.filter("n_shingles > 0"), component_by_digest, "digest", "n_rows"
        )
        .select("doc_id", "n_shingles", "component_id")
        .union(
            sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
        )
        .withColumn("kept", expr("doc_id = component_id"))
    )
