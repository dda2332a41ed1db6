"""Top-N rankings within potentially very large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, desc, first, row_number


def rank_top_items(
    df: DataFrame, keys: Sequence[str], item_col: str, count_expr: Column, top_n: int
) -> DataFrame:
    """Return each group's `top_n` non-null items by count, with their `rank`, count `n` and `share` of the group total.

    Ties are broken by ascending item. The group total is carried as an extra row that ranks first, so each
    task can prune to its top `top_n` + 1 rows per group before the window shuffle.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("n"), asc_nulls_first(item_col)
    )
    return (
        df.groupingSets([[*keys, item_col], keys], *keys, item_col)
        .agg(count_expr.alias("n"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
        .withColumn("share", col("n") / first("n").over(rank_window))
        .filter("place > 1")
        .selectExpr(*keys, "place - 1 AS rank", item_col, "n", "share")
    )
