"""Backlog reports on open cases.

Cases are pre-aggregated by date, so no report expands to one row per case and month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    last_day,
    least,
    lit,
    product,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from casetally.functions.columns import is_one_of, relative_change, sum_if, total_amount
from casetally.functions.dates import last_day_of, month_of, month_range, months_apart
from casetally.operators.cases import has_valid_dates, last_activity
from casetally.operators.months import fill_months
from casetally.operators.steps import get_current_stages
from casetally.process import CLOSED_STATUSES, TARGET_DAYS
from casetally.sources.workspace import materialise

FLOWS = ("n_opened", "n_closed")


def monthly_flows(
    cases: DataFrame, by: Sequence[str] = (), weight: Column | None = None
) -> DataFrame:
    """Count cases opened and closed per month, weighting rows by `weight`. Expects valid dates."""
    weight = lit(1) if weight is None else weight

    def build_event(date_col: str, opened: int, closed: int) -> Column:
        return struct(
            month_of(date_col).alias("month"),
            (weight * opened).alias("n_opened"),
            (weight * closed).alias("n_closed"),
        )

    events = inline(
        array(build_event("opened_on", 1, 0), build_event("closed_on", 0, 1))
    )
    dated_events = cases.select(*by, events).filter(col("month").isNotNull())
    return dated_events.groupBy("month", *by).agg(
        *[F.sum(name).alias(name) for name in FLOWS]
    )


def backlog_from_flows(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill missing months in `monthly_flows` output and add the running backlog."""
    running_window = Window.partitionBy(*by).orderBy("month")
    backlog = F.sum(col("n_opened") - col("n_closed")).over(running_window)
    return fill_months(flows, FLOWS, by).withColumn("n_backlog", backlog)


def monthly_backlog(
    cases: DataFrame,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute inflow, outflow and month-end backlog for every month in the data's range."""
    return backlog_from_flows(
        monthly_flows(cases.filter(has_valid_dates(closed_statuses)), by), by
    )


def backlog_aging(
    cases: DataFrame,
    report_month: date,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Aggregate the backlog by region and age band at every month end up to `report_month`."""
    last_open = least(
        add_months(month_of("closed_on"), -1), month_of(lit(report_month))
    )
    open_by_month = (
        cases.filter(
            has_valid_dates(closed_statuses) & (month_of("opened_on") <= last_open)
        )
        .groupBy("region", "opened_on", last_open.alias("last_open"))
        .agg(count("*").alias("n"), F.sum("amount").alias("amount"))
        .withColumn("month", explode(month_range(month_of("opened_on"), "last_open")))
    )
    age = datediff(last_day("month"), "opened_on")
    band = when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
    return open_by_month.groupBy(
        "month", "region", band.otherwise("91+").alias("age_band")
    ).agg(F.sum("n").alias("n_backlog"), total_amount())


def cohort_closure(
    cases: DataFrame,
    report_month: date,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Compute each monthly cohort's cumulative closure rate at month ends up to `report_month`."""
    months_taken = months_apart("opened_on", "closed_on").alias("months_taken")
    horizon = months_apart("month", lit(report_month)).cast("long")
    cohorts = (
        cases.filter(
            has_valid_dates(closed_statuses)
            & (col("opened_on") <= last_day_of(report_month))
        )
        .groupBy(month_of("opened_on").alias("month"), months_taken)
        .agg(count("*").alias("n"))
        .withColumn("months_after", explode(sequence(lit(0), horizon)))
        .groupBy("month", "months_after")
        .agg(
            F.sum("n").alias("n_cases"),
            sum_if(col("months_taken") <= col("months_after"), "n").alias("n_closed"),
        )
    )
    return cohorts.withColumn("share_closed", col("n_closed") / col("n_cases"))


def closure_curve(
    cases: DataFrame, report_day: date, closed_statuses: Sequence[str] = CLOSED_STATUSES
) -> DataFrame:
    """Compute each segment's Kaplan-Meier survival curve: the share still open by days elapsed.

    Cases still open on `report_day` are right-censored at that date.
    """
    days = datediff(least("closed_on", lit(report_day)), "opened_on").cast("long")
    durations = (
        cases.filter(
            has_valid_dates(closed_statuses) & (col("opened_on") <= report_day)
        )
        .groupBy("segment", days.alias("days"))
        .agg(
            count("*").alias("n"),
            count_if(col("closed_on") <= report_day).alias("n_closed"),
        )
    )
    segment_window = Window.partitionBy("segment")
    survival_rate = 1 - col("n_closed") / col("n_at_risk")
    return (
        durations.withColumn(
            "n_at_risk", F.sum("n").over(segment_window.orderBy(desc("days")))
        )
        .filter(col("n_closed") > 0)
        .withColumn(
            "share_open", product(survival_rate).over(segment_window.orderBy("days"))
        )
        .select("segment", "days", "n_at_risk", "n_closed", "share_open")
    )


def oldest_open_cases(
    headers: DataFrame,
    activity: DataFrame,
    steps: DataFrame,
    report_day: date,
    top_n: int = 10,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Return each unit's oldest open cases, with their current stage and last activity date.

    The top cases are materialised first, so steps and activity are filtered at scan time.
    """
    rank_window = Window.partitionBy("unit_id").orderBy("opened_on", "case_id")
    oldest = materialise(
        headers.filter(
            (col("opened_on") <= report_day) & ~is_one_of("status", closed_statuses)
        )
        .groupBy("unit_id", "case_id")
        .agg(F.min("opened_on").alias("opened_on"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    latest_activity = last_activity(activity.join(oldest, "case_id", "left_semi"))
    stages = get_current_stages(steps.join(oldest, "case_id", "left_semi"))
    return (
        oldest.join(latest_activity, "case_id", "left")
        .join(stages, "case_id", "left")
        .select(
            "unit_id",
            col("position").cast("long"),
            "case_id",
            datediff(lit(report_day), "opened_on").cast("long").alias("age_days"),
            "last_activity_on",
            "current_stage",
        )
    )


def month_end_scorecard(
    cases: DataFrame,
    report_month: date,
    target_days: int = TARGET_DAYS,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Compute each region's intake, growth, closures and backlog for one month in a single pass."""
    month = lit(report_month.replace(day=1))
    month_end = last_day_of(report_month)
    months_ago = months_apart("opened_on", month)
    is_valid = has_valid_dates(closed_statuses)
    is_closure = is_valid & col("closed_on").between(month, month_end)
    on_time = is_closure & (datediff("closed_on", "opened_on") <= target_days)
    still_open = is_valid & (col("closed_on").isNull() | (col("closed_on") > month_end))
    n_cases = count_if(months_ago == 0)
    return (
        cases.filter(col("opened_on") <= month_end)
        .groupBy(month.alias("month"), "region")
        .agg(
            n_cases.alias("n_cases"),
            count_if(months_ago < report_month.month).alias("ytd_cases"),
            relative_change(n_cases, count_if(months_ago == 1)).alias("mom_change"),
            relative_change(n_cases, count_if(months_ago == 12)).alias("yoy_change"),
            count_if(is_closure).alias("n_closed"),
            try_divide(count_if(on_time), count_if(is_closure)).alias(
                "share_within_target"
            ),
            count_if(still_open).alias("n_backlog"),
        )
    )
