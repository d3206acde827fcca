"""Wall-clock arithmetic on timestamps without a time zone.

`timestamp_diff` and `unix_micros` first convert such timestamps to the session time zone, which
shifts those that fall in a daylight-saving gap. Plain subtraction does not, so it is used here.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval

from casetally.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def wall_clock(moment: date | datetime | str | None) -> Column:
    """Build a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return lit(None if moment is None else str(moment)).cast("timestamp_ntz")


def add_hours(moment: ColumnOrName, hours: int) -> Column:
    return as_column(moment) + make_dt_interval(hours=lit(hours))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    elapsed = as_column(end) - as_column(start)
    seconds = elapsed.cast("long")
    fraction = elapsed - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_DAY
