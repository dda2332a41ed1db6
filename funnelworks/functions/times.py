"""Date and time arithmetic on timezone-naive timestamps.

`timestampdiff`, `unix_timestamp` and `date_trunc` convert their input through the session time zone,
which shifts it around DST transitions. These expressions give the same result in any session time zone.
"""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    make_dt_interval,
    next_day,
    to_date,
    trunc,
    when,
)

from funnelworks.functions.columns import ColumnOrName, as_column

DAY_SECONDS = 86_400
WEEK = timedelta(weeks=1)

_RUN_DATE_PATTERN = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
_MIN_RUN_DATE = date(1970, 1, 1)


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return trunc(to_date(timestamp), "week")


def arrived_in_week() -> Column:
    """Check whether a log row was captured before the week of its change ended, in time for that week's report."""
    return to_date("ts_captured") < next_day(to_date("updated_at_dt"), "Monday")


def midnight(day: ColumnOrName | date) -> Column:
    """Convert a date to a timezone-naive timestamp at 00:00."""
    return (lit(day) if isinstance(day, date) else as_column(day)).cast("timestamp_ntz")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return midnight(to_date(timestamp)) + make_dt_interval(lit(0), hour(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since 1970-01-01 00:00."""
    return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def monday_of(day: date) -> date:
    """Return the Monday of the week containing `day`."""
    return day - timedelta(days=day.weekday())


def parse_run_date(text: str | None) -> date:
    """Read a date written year-month-day, padded or not. Anything else, or a date before 1970, is a ValueError."""
    match = re.fullmatch(_RUN_DATE_PATTERN, text or "")
    if match is None:
        raise ValueError(f"run date {text!r} is not written year-month-day")
    try:
        run_date = date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"run date {text!r} is not a real date: {error}") from None
    if run_date < _MIN_RUN_DATE:
        raise ValueError(f"run date {text!r} lies before {_MIN_RUN_DATE}")
    return run_date


def reported_week(run_date: str) -> date:
    """Return the Monday of the last full week before the run date."""
    return monday_of(parse_run_date(run_date)) - WEEK


def parse_run_date_column(text: ColumnOrName) -> Column:
    """Parse a column with the same rules as `parse_run_date`, returning null instead of raising."""
    text = as_column(text)
    run_date = text.try_cast("date")
    return when(
        text.rlike(rf"^{_RUN_DATE_PATTERN}\z") & (run_date >= _MIN_RUN_DATE), run_date
    )
