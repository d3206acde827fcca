"""Turnaround and outcome reports for closed cases, all grouped by closing month.

Durations in whole days have low cardinality, so exact percentiles are computed from a histogram.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    percentile,
    rank,
    sequence,
    try_divide,
    weekday,
    when,
)

from casetally.functions.columns import sum_if
from casetally.functions.dates import weekdays_between
from casetally.operators.cases import get_closed_cases
from casetally.operators.joins import lookup_join
from casetally.operators.quantiles import GROUP_SIZE, values_at_ranks
from casetally.process import TARGET_DAYS
from casetally.sources.workspace import materialise


def _days_histogram(cases: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return (
        get_closed_cases(cases)
        .groupBy("month", *group_cols, "days")
        .agg(count("*").alias("n"))
    )


def monthly_turnaround(cases: DataFrame, target_days: int = TARGET_DAYS) -> DataFrame:
    """Compute turnaround in calendar days: mean, exact percentiles and count within target."""
    monthly_stats = (
        _days_histogram(cases)
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_closed"),
            F.sum(col("days") * col("n")).alias("total_days"),
            percentile("days", [0.5, 0.9], col("n")).alias("percentiles"),
            sum_if(col("days") <= target_days, "n").alias("n_within_target"),
        )
    )
    return monthly_stats.select(
        "month",
        "n_closed",
        (col("total_days") / col("n_closed")).alias("avg_days"),
        F.round(col("percentiles")[0], 1).alias("p50_days"),
        F.round(col("percentiles")[1], 1).alias("p90_days"),
        "n_within_target",
    )


def working_day_turnaround(cases: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute turnaround per region in working days, excluding weekends and regional holidays.

    Cases are pre-aggregated by opening and closing date, so each duration is computed only once.
    """
    date_ranges = (
        get_closed_cases(cases)
        .groupBy("month", "region", "opened_on", "closed_on")
        .agg(count("*").alias("n"))
    )
    calendars = (
        holidays.filter(weekday("holiday_on") < 5)
        .groupBy("region")
        .agg(collect_set("holiday_on").alias("days_off"))
    )
    days_off = F.filter(
        "days_off", lambda d: (d > col("opened_on")) & (d <= col("closed_on"))
    )
    days = weekdays_between("opened_on", "closed_on") - coalesce(
        array_size(days_off), lit(0)
    )
    return (
        lookup_join(date_ranges, calendars, "region")
        .withColumn("days", days)
        .groupBy("month", "region")
        .agg(
            F.sum("n").alias("n_closed"),
            (F.sum(col("days") * col("n")) / F.sum("n")).alias("avg_working_days"),
            F.max("days").alias("max_working_days"),
        )
    )


def outcome_rates(cases: DataFrame) -> DataFrame:
    """Compute outcome counts and approval rate by amount quartile across all closed cases."""
    cents = (col("amount") * 100).cast("long").alias("cents")
    closed = materialise(get_closed_cases(cases).select("month", "status", cents))

    # Nearest-rank quartiles: the smallest amounts with a cumulative share >= 25%, 50% and 75%.
    ranks = {f"q{k}": ceil(col(GROUP_SIZE) * k / 4) - 1 for k in (1, 2, 3)}
    quartiles = values_at_ranks(
        closed.dropna(subset="cents"), [], "cents", ranks
    ).first()
    size_band = lit(1)
    for name in ranks:
        size_band += (col("cents") > lit(quartiles[name])).cast("long")

    outcomes = closed.groupBy("month", size_band.alias("size_band")).agg(
        count_if(col("status") == "approved").alias("n_approved"),
        count_if(col("status") == "declined").alias("n_declined"),
        count_if(col("status") == "withdrawn").alias("n_withdrawn"),
    )
    n_decided = col("n_approved") + col("n_declined")
    return outcomes.withColumn("approval_rate", try_divide("n_approved", n_decided))


def unit_ranking(
    cases: DataFrame, target_days: int = TARGET_DAYS, months: int = 3
) -> DataFrame:
    """Rank units by share of cases closed within target over a rolling window of `months`.

    A unit is ranked only in months in which it closed at least one case.
    """
    lag = col("lag")
    exploded = _days_histogram(cases.dropna(subset="unit_id"), ["unit_id"]).withColumn(
        "lag", explode(sequence(lit(0), lit(months - 1)))
    )
    units = exploded.groupBy(add_months("month", lag).alias("month"), "unit_id").agg(
        F.sum("n").alias("n_closed"),
        percentile("days", 0.5, col("n")).alias("p50_days"),
        (sum_if(col("days") <= target_days, "n") / F.sum("n")).alias(
            "share_within_target"
        ),
        bool_or(lag == 0).alias("closed_any"),
    )
    window = Window.partitionBy("month").orderBy(desc("share_within_target"))
    ranked = units.filter("closed_any").withColumn(
        "unit_rank", rank().over(window).cast("long")
    )
    return ranked.drop("closed_any")


def turnaround_change_split(cases: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in mean turnaround into segment mix and speed effects.

    Each factor's change is weighted by the other factor's mean over the two months, so the effects
    sum to the total change. A segment missing from one month uses its mean from the other month.
    """
    window = Window.partitionBy("month")
    segment_stats = (
        get_closed_cases(cases)
        .groupBy("month", "segment")
        .agg(count("*").alias("n"), avg("days").alias("mean"))
        .withColumn("weight", col("n") / F.sum("n").over(window))
        .withColumn("lag", explode(lit([0, 1])))
    )
    pivoted = segment_stats.groupBy(
        add_months("month", "lag").alias("month"), "segment"
    ).agg(
        *[
            F.max(when(col("lag") == lag, col(metric))).alias(f"{metric}_{period}")
            for metric in ("weight", "mean")
            for period, lag in (("now", 0), ("before", 1))
        ]
    )
    comparable = (count("mean_now").over(window) > 0) & (
        count("mean_before").over(window) > 0
    )
    w0, w1 = (coalesce(name, lit(0.0)) for name in ("weight_before", "weight_now"))
    m0 = coalesce("mean_before", "mean_now")
    m1 = coalesce("mean_now", "mean_before")
    return (
        pivoted.withColumn("comparable", comparable)
        .filter("comparable")
        .select(
            "month",
            "segment",
            ((w1 - w0) * (m0 + m1) / 2).alias("mix_effect"),
            ((m1 - m0) * (w0 + w1) / 2).alias("speed_effect"),
        )
    )
