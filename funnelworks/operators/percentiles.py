"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, shiftright

_BLOCK_BITS = 12


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, with one column per percentile, such as `p90`.

    The histogram must have one row per group and integer value, with non-null keys; null values are ignored.
    It is scanned twice. The built-in exact percentiles hold a whole group in one task's memory. This instead uses
    the totals of blocks of 4,096 values to locate the block containing each percentile, and sorts only that block.
    """
    bucketed = histogram.filter(isnotnull(value_col)).withColumn(
        "block", shiftright(value_col, _BLOCK_BITS)
    )
    group_window = Window.partitionBy(*keys)
    target_blocks = (
        bucketed.groupBy(*keys, "block")
        .agg(F.sum(count_col).alias("in_block"))
        .withColumns(
            {
                "below": F.sum("in_block").over(group_window.orderBy("block"))
                - col("in_block"),
                "total": F.sum("in_block").over(group_window),
            }
        )
        .withColumn("percent", explode(lit(list(percentiles))))
        .filter(
            "below * 100 < total * percent AND total * percent <= (below + in_block) * 100"
        )
    )
    return (
        bucketed.join(target_blocks, [*keys, "block"])
        .withColumn(
            "reached",
            F.sum(count_col).over(
                Window.partitionBy(*keys, "percent").orderBy(value_col)
            ),
        )
        .filter("(below + reached) * 100 >= total * percent")
        .groupBy(*keys)
        .agg(
            *[
                expr(
                    f"min({value_col}) FILTER (WHERE percent = {percentile}) AS p{percentile}"
                )
                for percentile in percentiles
            ]
        )
    )
