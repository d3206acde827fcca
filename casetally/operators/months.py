"""Helpers for tables already aggregated to one row per month and group.

These tables grow with the number of months rather than cases, so window partitions stay small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lead,
    lit,
    row_number,
    when,
    year,
)

from casetally.functions.dates import month_index, month_range


def fill_months(
    monthly: DataFrame, count_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add missing months so that every group covers the table's full month range.

    Missing values in `count_cols` become 0; other metrics are null in the added rows.
    """
    all_rows = Window.partitionBy()
    group_window = Window.partitionBy(*by).orderBy("month")
    is_first = row_number().over(group_window) == 1
    gap_end = add_months(lead("month").over(group_window), -1)
    expanded = monthly.select(
        "*",
        when(is_first, F.min("month").over(all_rows))
        .otherwise(col("month"))
        .alias("_from"),
        coalesce(gap_end, F.max("month").over(all_rows)).alias("_to"),
    ).withColumn("_month", explode(month_range("_from", "_to")))

    is_original = col("_month") == col("month")
    metrics = {
        name: when(is_original, col(name)) for name in monthly.columns if name not in by
    }
    metrics |= {name: coalesce(metrics[name], lit(0)) for name in count_cols}
    return expanded.withColumns({**metrics, "month": col("_month")}).select(
        *monthly.columns
    )


def trailing_months_window(
    max_lag: int, min_lag: int, by: Sequence[str] = ()
) -> WindowSpec:
    """Return a window from `max_lag` to `min_lag` calendar months back, regardless of gaps."""
    return (
        Window.partitionBy(*by)
        .orderBy(month_index("month"))
        .rangeBetween(-max_lag, -min_lag)
    )


def year_to_date_window(by: Sequence[str] = ()) -> WindowSpec:
    return Window.partitionBy(*by, year("month")).orderBy("month")


def year_to_date(count_col: str) -> Column:
    return F.sum(count_col).over(year_to_date_window())
