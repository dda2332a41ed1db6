"""Expressions for the two closing statuses, won and lost, which have the same ids in every funnel."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from funnelworks.functions.columns import ColumnOrName, as_column

WON = "142"
LOST = "143"


def is_won(status: ColumnOrName = "status_id") -> Column:
    """Check whether the status is closed-won."""
    return as_column(status) == WON


def is_lost(status: ColumnOrName = "status_id") -> Column:
    """Check whether the status is closed-lost."""
    return as_column(status) == LOST


def is_closed(status: ColumnOrName = "status_id") -> Column:
    """Check whether the status is won or lost."""
    return as_column(status).isin(WON, LOST)


def first_time_where(condition: Column) -> Column:
    """Aggregate to the earliest `updated_at_dt` among rows matching a condition, e.g. `first_time_where(is_won())`."""
    return F.min(when(condition, col("updated_at_dt")))
