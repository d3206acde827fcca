"""Build the case table shared by the case reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from casetally.functions.columns import is_one_of
from casetally.functions.dates import month_of
from casetally.operators.joins import find_hot_keys, fits_broadcast, skew_join
from casetally.process import CLOSED_STATUSES

# A dimension table and the name of its join key, which must be unique in that table.
Dimension = tuple[DataFrame, str]


def with_dimensions(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Left join the dimensions in order, so one may supply the join key of the next.

    Rows with a null or unmatched key are kept with nulls. Skew handling doubles the scans of
    `df`, so it is used only for dimensions that are too large to broadcast. Hot keys are detected
    in a single scan for all of their join columns that are already present in `df`.
    """
    shuffle_keys = [key for dim_df, key in dimensions if not fits_broadcast(dim_df)]
    fact_keys = [key for key in shuffle_keys if key in df.columns]
    hot_keys = dict(zip(fact_keys, find_hot_keys(df, *fact_keys)))
    for dim_df, key in dimensions:
        df = skew_join(
            df, dim_df, key, hot_keys.get(key) if key in shuffle_keys else ()
        )
    return df


def last_activity(activity: DataFrame) -> DataFrame:
    """Return the latest activity date for each case."""
    dated_activity = activity.filter(col("activity_on").isNotNull())
    return dated_activity.groupBy("case_id").agg(
        F.max("activity_on").alias("last_activity_on")
    )


def build_cases(
    headers: DataFrame,
    activity: DataFrame,
    dimensions: Sequence[Dimension] = (),
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Enrich each header row with `closed_on` and the dimensions, preserving duplicates.

    The register has no closing date, so the last activity date is used for cases with a closed
    status. Activity is aggregated to one row per case before the join.
    """
    closed_on = when(is_one_of("status", closed_statuses), col("last_activity_on"))
    joined = with_dimensions(
        headers, [(last_activity(activity), "case_id"), *dimensions]
    )
    with_closing_date = joined.withColumn("last_activity_on", closed_on)
    return with_closing_date.withColumnRenamed("last_activity_on", "closed_on")


def has_valid_dates(closed_statuses: Sequence[str] = CLOSED_STATUSES) -> Column:
    """Check that a case has an opening date and, if closed, a closing date on or after it."""
    is_ordered = coalesce(col("closed_on") >= col("opened_on"), lit(False))
    return col("opened_on").isNotNull() & (
        is_ordered | ~is_one_of("status", closed_statuses)
    )


def get_opened_cases(cases: DataFrame) -> DataFrame:
    """Return cases that have an opening date, adding the opening `month`."""
    return cases.filter(col("opened_on").isNotNull()).withColumn(
        "month", month_of("opened_on")
    )


def get_closed_cases(cases: DataFrame) -> DataFrame:
    """Return closed cases with valid dates, adding closing `month` and calendar `days` to close."""
    return cases.filter(col("closed_on") >= col("opened_on")).withColumns(
        {"month": month_of("closed_on"), "days": datediff("closed_on", "opened_on")}
    )
