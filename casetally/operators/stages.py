"""Reports on the time that cases spend in each stage and on the resulting queues."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    format_string,
    inline,
    lag,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    raise_error,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from casetally.functions.columns import is_final, sum_if
from casetally.functions.dates import last_day_of, month_of, month_range
from casetally.functions.durations import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    add_hours,
    wall_clock,
)
from casetally.operators.joins import lookup_join
from casetally.operators.quantiles import GROUP_SIZE, values_at_ranks
from casetally.operators.steps import (
    STEP_ORDER,
    last_stage,
    log_month_bounds,
    moves,
    get_completed_stays,
    build_step_timeline,
    get_step_durations,
)
from casetally.operators.timeline import SLICE
from casetally.process import TARGET_DAYS, WAITING_STAGE
from casetally.sources.workspace import materialise

MOVE_KEY = ("month", "stage", "next_stage")

# A 64-bit sum of microseconds overflows at roughly 100 million one-day transitions.
MICROS_DECIMAL_TYPE = "decimal(38,0)"


def monthly_stage_times(steps: DataFrame) -> DataFrame:
    """Count stage transitions and sum their exact durations, by start month."""
    total = F.sum(col("micros").cast(MICROS_DECIMAL_TYPE))
    grouped = moves(steps).groupBy(*MOVE_KEY)
    return grouped.agg(count("*").alias("n_moves"), total.alias("total_micros"))


def with_integer_micros(stage_times: DataFrame) -> DataFrame:
    """Cast `total_micros` to a 64-bit integer, raising an error on overflow."""
    error_message = format_string(
        "total_micros %s does not fit a 64-bit integer; use the exact report",
        "total_micros",
    )
    long_micros = coalesce(
        col("total_micros").try_cast("long"), raise_error(error_message)
    )
    return stage_times.withColumn("total_micros", long_micros)


def stage_bottlenecks(steps: DataFrame) -> DataFrame:
    """Compute exact p50 and p90 stay durations and share of monthly time, per month and stage."""
    keys = ["month", "stage"]
    durations = materialise(get_completed_stays(steps).select(*keys, "micros"))
    positions = {
        name: (col(GROUP_SIZE) - 1) * q for name, q in (("p50", 0.5), ("p90", 0.9))
    }
    ranks = {f"{name}_below": floor(position) for name, position in positions.items()}
    ranks |= {f"{name}_above": ceil(position) for name, position in positions.items()}

    def interpolate_hours(name: str) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        fraction = positions[name] - floor(positions[name])
        return ((lower + (upper - lower) * fraction) / MICROS_PER_HOUR).alias(
            f"{name}_hours"
        )

    total = F.sum(col("micros").cast("double")).alias("spent")
    time_share = try_divide("spent", F.sum("spent").over(Window.partitionBy("month")))
    shares = (
        durations.groupBy(*keys)
        .agg(total)
        .select(*keys, time_share.alias("time_share"))
    )
    return (
        values_at_ranks(durations, keys, "micros", ranks)
        .join(shares, keys)
        .select(
            *keys,
            col(GROUP_SIZE).alias("n_stays"),
            *[interpolate_hours(name) for name in positions],
            "time_share",
        )
    )


def stage_load(steps: DataFrame) -> DataFrame:
    """Compute the month-end, mean and peak end-of-day case count for each non-final stage.

    The load is the running sum of the net change per stage and day.
    """

    def build_delta(time_col: str, delta: int) -> Column:
        return struct(
            col(time_col).cast("date").alias("day"), lit(delta).alias("change")
        )

    daily_deltas = (
        get_step_durations(build_step_timeline(steps))
        .filter(~is_final())
        .select(
            "stage", inline(array(build_delta("ts", 1), build_delta("next_ts", -1)))
        )
        .filter(col("day").isNotNull())
        .groupBy("stage", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("logged", log_month_bounds(steps))
    )
    by_day = Window.partitionBy("stage").orderBy("day")
    start = when(row_number().over(by_day) == 1, col("logged.first")).otherwise(
        col("day")
    )
    end = coalesce(lead("day").over(by_day) - 1, last_day("logged.last"))
    intervals = daily_deltas.select(
        "stage",
        col("day").alias("changed_on"),
        F.sum("change").over(by_day).alias("load"),
        sequence(unix_date(start), unix_date(end)).alias("days"),
    )
    day = date_from_unix_date("day_number")
    load = when(day >= col("changed_on"), col("load")).otherwise(0)
    return (
        intervals.withColumn("day_number", explode("days"))
        .groupBy(month_of(day).alias("month"), "stage")
        .agg(
            max_by(load, day).alias("n_month_end"),
            avg(load).alias("avg_load"),
            F.max(load).alias("peak_load"),
            min_by(day, struct(-load, day)).alias("peak_on"),
        )
    )


def stage_roll_forward(steps: DataFrame) -> DataFrame:
    """Count cases by their stages at consecutive month ends, including idle unfinished cases.

    Each case is aggregated to one row per active month. Idle months are added after counting.
    """
    by_month = Window.partitionBy("case_id").orderBy("active_in")
    transition_counts = (
        steps.groupBy("case_id", month_of("ts").alias("active_in"))
        .agg(last_stage().alias("to_stage"))
        .select(
            "active_in",
            lag("to_stage").over(by_month).alias("stage_before"),
            "to_stage",
            lead("active_in").over(by_month).alias("active_again"),
        )
        .groupBy("active_in", "stage_before", "to_stage", "active_again")
        .agg(count("*").alias("n"))
    )
    idle_until = coalesce(
        add_months("active_again", -1), log_month_bounds(steps)["last"]
    )
    end_month = when(is_final("to_stage"), col("active_in")).otherwise(idle_until)
    is_idle = col("month") > col("active_in")
    from_stage = when(is_idle, col("to_stage")).otherwise(col("stage_before"))
    return (
        transition_counts.withColumn("counted_until", end_month)
        .withColumn("month", explode(month_range("active_in", "counted_until")))
        .groupBy("month", from_stage.alias("from_stage"), "to_stage")
        .agg(F.sum("n").alias("n_cases"), sum_if(is_idle, "n").alias("n_idle"))
    )


def stage_rule_breaches(steps: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the transitions that `rules` do not allow or that exceed their time limit."""
    limits = rules.select(
        "stage", "next_stage", "max_hours", lit(True).alias("allowed")
    )
    hours = col("micros") / MICROS_PER_HOUR
    breach = when(col("allowed").isNull(), "not_allowed")
    breach = breach.when(hours > col("max_hours"), "too_slow")
    return (
        lookup_join(moves(steps), limits, ["stage", "next_stage"])
        .select(
            "step_id",
            "case_id",
            *MOVE_KEY,
            hours.alias("hours"),
            breach.alias("breach"),
        )
        .filter(col("breach").isNotNull())
    )


def net_turnaround(steps: DataFrame, target_days: int = TARGET_DAYS) -> DataFrame:
    """Summarise time to first reach a final stage by month, gross and net of requester waits."""
    timeline = build_step_timeline(steps)
    slices = (
        get_step_durations(timeline)
        .withColumn("unfinished", count_if(is_final()).over(timeline.so_far) == 0)
        .groupBy("case_id", SLICE)
        .agg(
            F.min("ts").alias("started_at"),
            F.min(when(is_final(), col("ts"))).alias("finished_at"),
            sum_if(col("unfinished") & (col("stage") == WAITING_STAGE), "micros").alias(
                "wait"
            ),
        )
    )
    window = Window.partitionBy("case_id").orderBy(SLICE)
    prior_finishes = count("finished_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cases = (
        slices.withColumn("counts", prior_finishes == 0)
        .filter("counts")
        .groupBy("case_id")
        .agg(
            month_of(F.min("finished_at")).alias("month"),
            micros_between(F.min("started_at"), F.min("finished_at")).alias("gross"),
            F.sum("wait").alias("wait"),
        )
    )
    gross = col("gross")
    net = col("gross") - col("wait")
    target_micros = target_days * MICROS_PER_DAY
    return (
        cases.filter(col("month").isNotNull())
        .groupBy("month")
        .agg(
            count("*").alias("n_cases"),
            (avg(gross) / MICROS_PER_HOUR).alias("avg_gross_hours"),
            (avg(net) / MICROS_PER_HOUR).alias("avg_net_hours"),
            count_if(gross <= target_micros).alias("n_gross_within"),
            count_if(net <= target_micros).alias("n_net_within"),
        )
    )


def first_step_counts(steps: DataFrame) -> DataFrame:
    """Count the steps that start a case (`n_first`) per month and stage."""
    return (
        steps.groupBy("case_id")
        .agg(F.min(struct(*STEP_ORDER, "stage")).alias("step"))
        .groupBy(month_of("step.ts").alias("month"), "step.stage")
        .agg(count("*").alias("n_first"))
    )


def monthly_step_counts(
    steps: DataFrame, first_counts: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count steps, distinct cases and first steps per month and stage, for a range of months.

    Only that range of `steps` is read. `first_counts` is `first_step_counts` of the full log.
    """
    start = wall_clock(first_month)
    end = add_hours(wall_clock(last_day_of(last_month)), 24)
    counts = (
        steps.filter((col("ts") >= start) & (col("ts") < end))
        .select(month_of("ts").alias("month"), "stage", "case_id", "step_id")
        .distinct()
        .groupBy("month", "stage")
        .agg(count("*").alias("n_steps"), count_distinct("case_id").alias("n_cases"))
    )
    return counts.join(first_counts, ["month", "stage"], "left").fillna(
        0, subset="n_first"
    )
