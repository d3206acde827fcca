"""Staffing reports. Work is attributed to the unit where its handler was posted that day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    dayofmonth,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from casetally.functions.dates import last_day_of, month_of, month_range
from casetally.operators.cases import get_closed_cases
from casetally.operators.joins import skew_join
from casetally.operators.steps import STEP_ORDER
from casetally.operators.timeline import Timeline
from casetally.sources.workspace import materialise


def with_posted_unit(df: DataFrame, postings: DataFrame, time_col: str) -> DataFrame:
    """Add the handler's `unit_id` as of the date in `time_col`, or null if there is no posting.

    A posting is active from `valid_from` (inclusive) to `valid_to` (exclusive). Overlaps are
    resolved by the latest start date, then the highest posting id.

    Postings are grouped into one roster per handler and month, for the months present in `df`.
    This turns the range join into an equi-join, so overlapping postings cannot duplicate rows.
    """
    dated = df.withColumns(
        {"_day": col(time_col).cast("date"), "_month": month_of(time_col)}
    )
    months = dated.select("_month").distinct().agg(collect_list("_month")).scalar()
    joined = skew_join(
        dated, _build_monthly_rosters(postings, months), ["handler_id", "_month"]
    )
    return joined.select(*df.columns, _unit_id_on(col("_day")))


def _build_monthly_rosters(postings: DataFrame, months: Column) -> DataFrame:
    """Collect each handler's active postings for each of `months`, highest precedence first.

    A roster keeps one posting per date range, and a month has at most 496 distinct ranges.
    """

    def clip_to_month(month: Column) -> tuple[Column, Column]:
        return greatest("valid_from", month), least(
            col("valid_to") - 1, F.last_day(month)
        )

    def overlaps_month(month: Column) -> Column:
        first, last = clip_to_month(month)
        return first <= last

    first_day, last_day = clip_to_month(col("_month"))
    roster_entry = struct("posting.*", "first_day", "last_day")
    return (
        postings.withColumn("_months", months)
        .withColumn("_month", explode(F.filter("_months", overlaps_month)))
        .groupBy(
            "handler_id",
            "_month",
            first_day.alias("first_day"),
            last_day.alias("last_day"),
        )
        .agg(F.max(struct("valid_from", "posting_id", "unit_id")).alias("posting"))
        .groupBy("handler_id", "_month")
        .agg(sort_array(collect_list(roster_entry), asc=False).alias("_roster"))
    )


def _unit_id_on(day: Column) -> Column:
    active = F.filter(
        "_roster", lambda entry: day.between(entry["first_day"], entry["last_day"])
    )
    return get(active, 0)["unit_id"].alias("unit_id")


def unit_handovers(steps: DataFrame, postings: DataFrame) -> DataFrame:
    """Count monthly case handovers between units, ignoring steps without a unit."""
    handled = steps.dropna(subset="handler_id").select(
        "case_id", *STEP_ORDER, "handler_id"
    )
    with_units = materialise(
        with_posted_unit(handled, postings, "ts").drop("handler_id")
    )
    timeline = Timeline(
        with_units.filter(col("unit_id").isNotNull()), ["case_id"], STEP_ORDER
    )
    return (
        timeline.with_next("unit_id", "ts")
        .filter(col("unit_id") != col("next_unit_id"))
        .groupBy(
            month_of("next_ts").alias("month"),
            col("unit_id").alias("from_unit_id"),
            col("next_unit_id").alias("to_unit_id"),
        )
        .agg(
            count("*").alias("n_handovers"), count_distinct("case_id").alias("n_cases")
        )
    )


def unit_effort(activity: DataFrame, postings: DataFrame) -> DataFrame:
    """Aggregate logged work per month and unit, grouping unmatched entries under a null unit."""
    entries = activity.select(
        "activity_id", "case_id", "activity_on", "handler_id", "work_minutes"
    )
    return (
        with_posted_unit(entries.dropna(subset="activity_on"), postings, "activity_on")
        .distinct()
        .groupBy(month_of("activity_on").alias("month"), "unit_id")
        .agg(
            count("*").alias("n_entries"),
            count_distinct("case_id").alias("n_cases"),
            count_distinct("handler_id").alias("n_handlers"),
            F.sum("work_minutes").alias("total_minutes"),
        )
    )


def unit_productivity(
    cases: DataFrame, postings: DataFrame, report_month: date
) -> DataFrame:
    """Compute average headcount and closures per head by unit and month, up to `report_month`."""
    months = postings.agg(
        month_range(month_of(F.min("valid_from")), lit(report_month))
    ).scalar()
    days_in_month = dayofmonth(F.last_day("_month"))
    headcount = (
        _build_monthly_rosters(postings, months)
        .withColumn("offset", explode(sequence(lit(0), days_in_month - 1)))
        .groupBy(
            col("_month").alias("month"), _unit_id_on(date_add("_month", "offset"))
        )
        .agg((count("*") / F.max(days_in_month)).alias("avg_staff"))
    )
    closed_counts = (
        get_closed_cases(cases)
        .filter(col("closed_on") <= last_day_of(report_month))
        .groupBy("month", "unit_id")
        .agg(count("*").alias("n_closed"))
    )
    return (
        headcount.join(closed_counts, ["month", "unit_id"], "full")
        .filter(col("unit_id").isNotNull())
        .fillna(0, subset=["avg_staff", "n_closed"])
        .withColumn("closed_per_head", try_divide("n_closed", "avg_staff"))
    )


def four_eyes_check(
    steps: DataFrame,
    preparation_stage: str = "review",
    decision_stage: str = "decision",
) -> DataFrame:
    """Count the cases each handler decided per month, and how many they had also prepared.

    A case counts once per handler, in the month of that handler's last decision step on it.
    """

    def order_key_if_stage(stage: str) -> Column:
        return when(col("stage") == stage, struct(*STEP_ORDER))

    handled = steps.filter(col("handler_id").isNotNull())
    return (
        handled.filter(col("stage").isin(preparation_stage, decision_stage))
        .groupBy("case_id", "handler_id")
        .agg(
            F.min(order_key_if_stage(preparation_stage)).alias("prepared"),
            F.max(order_key_if_stage(decision_stage)).alias("decided"),
        )
        .filter(col("decided").isNotNull())
        .groupBy(month_of("decided.ts").alias("month"), "handler_id")
        .agg(
            count("*").alias("n_decided"),
            count_if(col("prepared") < col("decided")).alias("n_self_prepared"),
        )
    )
