"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased SQL expression per keyword argument, e.g. `df.agg(*named_exprs(n_rows="count(*)"))`."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]
