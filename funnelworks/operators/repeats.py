"""Expand rows with a count back into individual duplicate rows."""

from pyspark.sql import DataFrame

_COPIES_PER_BLOCK = 10_000


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its count in `count_col`, which must be positive, and drop that column.

    The copies are split into blocks, which are repartitioned across all tasks before being exploded.
    """
    columns = df.drop(count_col).columns
    # An explicit partition count stops AQE from coalescing partitions that are only small before the explode.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_BLOCK})) AS copies_before",
        )
        .repartition(num_partitions, *columns, "copies_before")
        .selectExpr(
            "*",
            f"explode(sequence(1L, least({count_col} - copies_before, {_COPIES_PER_BLOCK}))) AS copy_no",
        )
        .selectExpr(*columns)
    )
