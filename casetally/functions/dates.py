"""Calendar arithmetic. A month is always represented by its first day."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    datediff,
    floor,
    least,
    lit,
    sequence,
    transform,
    trunc,
    weekday,
    when,
    year,
)

from casetally.functions.columns import ColumnOrName, as_column

_REFERENCE_MONDAY = date(1970, 1, 5)


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a date or wall-clock timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(day) * 12 + F.month(day)


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    return month_index(end) - month_index(start)


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the months from `start` to `end` inclusive; null if `end` is an earlier month."""
    span = months_apart(start, end)
    offsets = when(span >= 0, sequence(lit(0), span))
    return transform(offsets, lambda offset: add_months(start, offset))


def weekdays_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) from `start` (exclusive) to `end` (inclusive)."""
    return _business_day_index(end) - _business_day_index(start)


def _business_day_index(day: ColumnOrName) -> Column:
    weeks = floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7)
    return weeks * 5 + least(weekday(day), lit(4))


def last_day_of(month: date) -> date:
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])
