"""Views of the step log shared by the stage reports.

A case's steps are ordered by `ts`, then `step_id`. Rows with the same `step_id` are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p, max_by, struct

from casetally.functions.columns import is_final
from casetally.functions.dates import month_of
from casetally.functions.durations import MICROS_PER_HOUR, micros_between
from casetally.operators.timeline import Timeline

STEP_ORDER = ("ts", "step_id")


def build_step_timeline(steps: DataFrame) -> Timeline:
    return Timeline(
        steps.select("case_id", *STEP_ORDER, "stage"), ["case_id"], STEP_ORDER
    )


def get_step_durations(timeline: Timeline) -> DataFrame:
    """Return each step with its `month`, `next_stage`, `next_ts` and duration in `micros`."""
    return timeline.with_next("stage", "ts").withColumns(
        {"month": month_of("ts"), "micros": micros_between("ts", "next_ts")}
    )


def moves(steps: DataFrame) -> DataFrame:
    """Return transitions (steps that have a next step) with their durations."""
    return get_step_durations(build_step_timeline(steps)).filter(
        col("next_ts").isNotNull()
    )


def get_completed_stays(steps: DataFrame) -> DataFrame:
    """Return transitions out of non-final stages, i.e. completed periods of work or waiting."""
    return moves(steps).filter(~is_final())


def aggregate_case_transitions(steps: DataFrame) -> DataFrame:
    """Compute `n_moves`, `first_taken` and mean `log_hours` per case and transition type.

    A case's last step is included, with a null `next_stage`.
    """
    return (
        get_step_durations(build_step_timeline(steps))
        .groupBy("case_id", "stage", "next_stage")
        .agg(
            count("*").alias("n_moves"),
            F.min(struct(*STEP_ORDER)).alias("first_taken"),
            avg(log1p(col("micros") / MICROS_PER_HOUR)).alias("log_hours"),
        )
    )


def last_stage() -> Column:
    """Return an aggregate expression for the stage of the last step in a group."""
    return max_by("stage", struct(*STEP_ORDER))


def get_current_stages(steps: DataFrame) -> DataFrame:
    return steps.groupBy("case_id").agg(last_stage().alias("current_stage"))


def log_month_bounds(steps: DataFrame) -> Column:
    """Return the `first` and `last` month of the full log as a scalar subquery."""
    bounds = struct(
        month_of(F.min("ts")).alias("first"), month_of(F.max("ts")).alias("last")
    )
    return steps.agg(bounds).scalar()
