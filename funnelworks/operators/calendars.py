"""Helpers for a change log's time range. The range is exposed through scalar subqueries to avoid a join."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, sequence, to_date

from funnelworks.functions.times import WEEK, week_start


def get_logged_weeks(log: DataFrame) -> list[date]:
    """Return the sorted start dates (Mondays) of the weeks in which the log has changes."""
    return sorted(
        week for (week,) in log.select(week_start("updated_at_dt")).distinct().collect()
    )


def filter_by_weeks(log: DataFrame, week_starts: Collection[date]) -> DataFrame:
    """Filter the log to rows updated in the weeks starting on the given Mondays.

    Spark doesn't push down TIMESTAMP_NTZ predicates to Parquet, so a full scan is avoided only if the log
    is partitioned by `change_date`.
    """
    if not week_starts:
        return log.filter("false")
    start = min(week_starts)
    end = max(week_starts) + WEEK
    if "change_date" in log.columns:
        log = log.filter(
            f"change_date IS NULL OR change_date >= DATE '{start}' AND change_date < DATE '{end}'"
        )
    log = log.filter(
        f"updated_at_dt >= TIMESTAMP_NTZ '{start}' AND updated_at_dt < TIMESTAMP_NTZ '{end}'"
    )
    has_gaps = len(set(week_starts)) < (end - start) // WEEK
    return (
        log.filter(week_start("updated_at_dt").isin(sorted(week_starts)))
        if has_gaps
        else log
    )


def latest_change_time(log: DataFrame) -> Column:
    """Return the log's latest change time, used as "now" so that results don't depend on the wall clock."""
    return log.agg(F.max("updated_at_dt")).scalar()


def explode_by_day(df: DataFrame, log: DataFrame, output_col: str) -> DataFrame:
    """Explode each row into one row per date (`output_col`) from the log's first change through its last."""
    return _explode_by_date(df, log, to_date("updated_at_dt"), 1, output_col)


def explode_by_week(df: DataFrame, log: DataFrame, output_col: str) -> DataFrame:
    """Explode each row into one row per week in the log's time range, with the week's Monday in `output_col`."""
    return _explode_by_date(df, log, week_start("updated_at_dt"), 7, output_col)


def _explode_by_date(
    df: DataFrame, log: DataFrame, date_col: Column, step_days: int, output_col: str
) -> DataFrame:
    dates = log.agg(
        sequence(F.min(date_col), F.max(date_col), expr(f"INTERVAL {step_days} DAYS"))
    ).scalar()
    return df.withColumn(output_col, dates).withColumn(output_col, explode(output_col))
