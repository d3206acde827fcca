"""Reports on the paths that cases take through the stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    bool_or,
    collect_list,
    count_distinct,
    count_if,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from casetally.functions.columns import sum_if
from casetally.functions.dates import month_of
from casetally.functions.durations import MICROS_PER_HOUR, hours_between
from casetally.operators.intake import with_month_share
from casetally.operators.steps import (
    STEP_ORDER,
    build_step_timeline,
    get_step_durations,
)
from casetally.operators.timeline import SLICE, UNCUT
from casetally.process import MAIN_ROUTE


def funnel_positions(steps: DataFrame, route: Sequence[str] = MAIN_ROUTE) -> DataFrame:
    """Return each case's first `month` and the number of `route` stages it `reached` in order.

    Slices of a case are processed independently, so their starting funnel position is unknown.
    For each position, a slice computes the minimum starting position from which its steps reach
    it. Folding these small summaries in slice order gives the case's final position.
    """
    if len(set(route)) != len(route):
        raise ValueError("the stages of a funnel must differ from each other")
    timeline = build_step_timeline(steps)
    df, start_cols = timeline.rows, []
    for position, stage in enumerate(route, start=1):
        previous_min_start = F.col(start_cols[-1]) if start_cols else lit(0)
        min_start = F.min(
            when(F.col("stage") == stage, previous_min_start).otherwise(position)
        )
        start_cols.append(f"start_for_{position}")
        df = df.withColumn(start_cols[-1], min_start.over(timeline.so_far))

    slices = df.groupBy("case_id", SLICE).agg(
        F.min("ts").alias("started_at"),
        array(*[F.min(col) for col in start_cols]).alias("needs"),
    )
    final_position = aggregate(
        sort_array(collect_list(struct(SLICE, "needs"))),
        lit(0),
        lambda acc, summary: size(
            F.filter(summary["needs"], lambda required: required <= acc)
        ),
    )
    return slices.groupBy("case_id").agg(
        month_of(F.min("started_at")).alias("month"), final_position.alias("reached")
    )


def stage_funnel(steps: DataFrame, route: Sequence[str] = MAIN_ROUTE) -> DataFrame:
    """Compute the case count and conversion rate at each stage of `route` per monthly cohort."""
    counts = [
        count_if(F.col("reached") >= position) for position in range(len(route) + 1)
    ]
    cohorts = (
        funnel_positions(steps, route)
        .groupBy("month")
        .agg(array(*counts).alias("counts"))
    )
    previous_count = F.col("counts")[F.col("index")]
    count = F.col("counts")[F.col("index") + 1]
    return cohorts.select(
        "*", posexplode(lit(list(route))).alias("index", "stage")
    ).select(
        "month",
        (F.col("index") + 1).cast("long").alias("position"),
        "stage",
        count.alias("n_cases"),
        try_divide(count, previous_count).alias("conversion"),
    )


def monthly_rework(steps: DataFrame) -> DataFrame:
    """Count re-entries and the hours spent on them, per month and stage.

    A step is an entry if its stage differs from the previous step's. Every entry after a case's
    first into that stage is a re-entry. Only candidate re-entries are shuffled by case.
    """
    timeline = build_step_timeline(steps)
    stage_window = Window.partitionBy("case_id", SLICE, "stage").orderBy(*STEP_ORDER)
    flagged = timeline.with_previous(get_step_durations(timeline), "stage").withColumn(
        "first_in_slice", when(row_number().over(stage_window) == 1, F.col(SLICE))
    )
    first_in_slice = F.col("first_in_slice")
    is_entry = ~F.col("previous_stage").eqNullSafe(F.col("stage"))
    candidate = when(is_entry & ~first_in_slice.eqNullSafe(UNCUT), F.col("case_id"))
    counts = flagged.groupBy(
        "month", "stage", candidate.alias("case_id"), first_in_slice
    ).agg(
        F.count("*").alias("n"), F.sum(F.col("micros").cast("double")).alias("micros")
    )
    earliest_slice = F.min(first_in_slice).over(Window.partitionBy("case_id", "stage"))
    already_visited = first_in_slice.isNull() | (first_in_slice > earliest_slice)
    is_reentry = F.col("returning")
    return (
        counts.withColumn("returning", F.col("case_id").isNotNull() & already_visited)
        .groupBy("month", "stage")
        .agg(
            F.sum("n").alias("n_steps"),
            sum_if(is_reentry, "n").alias("n_returns"),
            count_distinct(when(is_reentry, F.col("case_id"))).alias(
                "n_cases_returned"
            ),
            (sum_if(is_reentry, "micros") / MICROS_PER_HOUR).alias("return_hours"),
        )
    )


def route_variants(steps: DataFrame) -> DataFrame:
    """Count cases per month and route (a case's distinct stages in order of first entry).

    Each case is aggregated to one row per stage, regardless of how many steps it has.
    """
    visited = steps.groupBy("case_id", "stage").agg(
        F.min(struct(*STEP_ORDER)).alias("entered"),
        F.max("ts").alias("last_ts"),
        (F.min("step_id") < F.max("step_id")).alias("revisited"),
    )
    sorted_stages = sort_array(collect_list(struct("entered", "stage")))
    cases = visited.groupBy("case_id").agg(
        month_of(F.min("entered.ts")).alias("month"),
        array_join(sorted_stages["stage"], ">").alias("route"),
        bool_or("revisited").alias("looping"),
        hours_between(F.min("entered.ts"), F.max("last_ts")).alias("hours"),
    )
    variants = cases.groupBy("month", "route").agg(
        F.count("*").alias("n_cases"),
        count_if("looping").alias("n_looping"),
        avg("hours").alias("avg_hours"),
    )
    return with_month_share(variants).select(
        "month", "route", "n_cases", "share", "n_looping", "avg_hours"
    )
