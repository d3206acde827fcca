"""Column expression helpers shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from casetally.process import FINAL_STAGES

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def is_one_of(column: ColumnOrName, values: Sequence[str]) -> Column:
    """Test for an exact match in `values`; null input returns false instead of null."""
    return coalesce(as_column(column).isin(*values), lit(False))


def is_final(stage: ColumnOrName = "stage") -> Column:
    return is_one_of(stage, FINAL_STAGES)


def total_amount(amount: ColumnOrName = "amount") -> Column:
    """Sum amounts exactly before casting to double; null if every amount is null."""
    return F.sum(amount).cast("double").alias("total_amount")


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that meet `condition`; 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change as a fraction of `previous`; null if `previous` is 0 or null."""
    return try_divide(as_column(current) - as_column(previous), previous)
