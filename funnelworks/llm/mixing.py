"""Mix sources to target weights: take full epochs, then fill the remainder by weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006: each document's sampling
key is an exponential variate divided by its weight, and the smallest keys are selected until the token budget is met.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from funnelworks.operators.joins import broadcast_if_small
from funnelworks.sources.folders import materialise

# Sampling keys are sorted within log-scale buckets (cells), this many per power of two.
# Each cell is expected to hold less than 0.1% of its source.
_CELLS_PER_DOUBLING = 256


class Mixer:
    """Samples data mixtures from documents with `doc_id` and `source` columns.

    `size` is a document's token count and `quality` is its sampling weight; both are expressions over the document
    columns. The sampling key depends only on the id, the weight and `seed`, so results are deterministic.

    A null source is treated as its own source, and a null size as 0. Documents with null or non-positive quality are
    sampled last, and ties are broken by `doc_id`. Documents are never truncated. Duplicate rows each count and are
    selected together. Empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, size: Column, quality: Column, seed: int = 0):
        self._docs = docs.filter("doc_id IS NOT NULL")
        hash_bits = shiftrightunsigned(
            xxhash64(col("doc_id").cast("bigint"), lit(seed)), 12
        )
        weight = nanvl(quality.cast("double"), lit(0.0))
        sampling_key = when(
            weight > 0, -log((hash_bits + 0.5) / 2.0**52) / weight
        ).otherwise(float("inf"))
        self._draw = struct(sampling_key.alias("key"), "doc_id").alias("draw")
        size = greatest(size.cast("bigint"), lit(0)).alias("size")
        self._drawn = materialise(self._docs.select("source", size, self._draw))
        self.sources = materialise(
            self._drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def quotas(
        self, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0
    ) -> DataFrame:
        """Compute the token `target`, number of full `epochs` and sampling cutoff `last_draw` for each `source`.

        A budget of `share` times the corpus size is allocated across sources in proportion to `weight`. Each target
        is capped at `max_epochs` times its `source_size`, and the excess is redistributed to the other sources. A
        source without a positive weight gets nothing. The selected size is within half a document of the target.
        """
        targets = materialise(
            _compute_token_targets(self.sources, weights, share, max_epochs)
        )
        cutoffs = (
            _join_on_source(_compute_cumulative_sizes(self._drawn), targets)
            .filter("size_before + size / 2 < target - epochs * source_size")
            .groupBy("source")
            .agg(F.max("draw").alias("last_draw"))
        )
        return materialise(_join_on_source(targets, cutoffs))

    def plan(self, quotas: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, tokens `taken`, `source` and `copies`."""
        return _with_copies(self._drawn, quotas).selectExpr(
            "draw.doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def mix(self, quotas: DataFrame) -> DataFrame:
        """Return the selected rows with all columns, once per copy. Sampling keys are recomputed to avoid a join."""
        docs_with_copies = _with_copies(
            self._docs.select("source", self._draw, struct("*").alias("row")), quotas
        )
        return docs_with_copies.selectExpr(
            "row", "explode(array_repeat(0, int(copies)))"
        ).select("row.*")


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to distinct sources, ordered by code point with nulls last."""
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.select(
        "source",
        lit([float(weight) for weight in weights])[index % len(weights)].alias(
            "weight"
        ),
    )


def plain_text_score(text: Column) -> Column:
    """Compute a cheap quality weight: 1 for plain prose, 0.5 at one run of markup per 100 bytes, tending to 0."""
    n_markup_runs = regexp_count(text, lit(r"[!#$%&*<=>@^_`{|}~]+"))
    return 1 / (1 + 100.0 * n_markup_runs / (octet_length(text) + 1))


def _join_on_source(df: DataFrame, source_lookup: DataFrame) -> DataFrame:
    source_lookup = broadcast_if_small(
        source_lookup.withColumnRenamed("source", "its_source")
    )
    return df.join(source_lookup, expr("source <=> its_source"), "left").drop(
        "its_source"
    )


def _with_copies(df: DataFrame, quotas: DataFrame) -> DataFrame:
    return _join_on_source(df, quotas).withColumn(
        "copies", expr("epochs + if(draw <= last_draw, 1, 0)")
    )


def _compute_token_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate tokens by water-filling: each source gets the same tokens per unit of weight, up to its cap.

    The unpartitioned windows process only one row per source.
    """
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(try_divide("cap", "weight"), "source")
    # Compute the fill level assuming only the preceding sources are capped. The actual level is the maximum of these.
    allocated = F.sum("cap").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cap")
    remaining_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    fill_level = try_divide(
        share * F.sum("source_size").over(global_window) - allocated, remaining_weight
    )
    return (
        _join_on_source(
            sources,
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.max("weight").alias("weight")),
        )
        .withColumn(
            "cap",
            when(col("weight") > 0, float(max_epochs) * col("source_size")).otherwise(
                0.0
            ),
        )
        .withColumn("level", fill_level)
        .withColumn(
            "target", least("cap", F.max("level").over(global_window) * col("weight"))
        )
        .selectExpr(
            "source",
            "source_size",
            "target",
            "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        )
    )


def _compute_cumulative_sizes(keyed_docs: DataFrame) -> DataFrame:
    """Compute the per-source prefix sum `size_before` of each distinct `draw`, without sorting a source in one task."""
    # Infinite keys are ordered by id, so they are bucketed by id into cells that sort after all finite keys.
    cell_number = expr(
        f"""if(draw.key < double('infinity'), floor(log2(draw.key) * {_CELLS_PER_DOUBLING}),
        shiftright(bigint(draw.doc_id), 20) + {2**44})"""
    )
    sizes_by_key = (
        keyed_docs.groupBy(
            struct("source", cell_number.alias("number")).alias("cell"), "draw"
        )
        .agg(F.sum("size").alias("size"))
        .hint("shuffle_merge")
    )
    source_window = Window.partitionBy("cell.source").orderBy("cell.number")
    cells = sizes_by_key.groupBy("cell").agg(F.sum("size").alias("size"))
    cells = cells.select(
        "cell", (F.sum("size").over(source_window) - col("size")).alias("offset")
    )
    size_before = (
        col("offset")
        + F.sum("size").over(Window.partitionBy("cell").orderBy("draw"))
        - col("size")
    )
    return sizes_by_key.join(cells, "cell").select(
        "cell.source", "draw", "size", size_before.alias("size_before")
    )
