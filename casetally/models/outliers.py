"""Outlier scoring and ranking of cases by how far their handling deviates from the norm."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log,
    log10,
    log1p,
    min_by,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from casetally.functions.columns import is_final, is_one_of
from casetally.functions.dates import month_of
from casetally.models.discovery import START
from casetally.operators.joins import lookup_join
from casetally.operators.steps import aggregate_case_transitions
from casetally.operators.timeline import Timeline
from casetally.process import CLOSED_STATUSES
from casetally.sources.workspace import materialise

OUTLIER_FEATURES = ("route", "timing", "effort", "value")

# Only high values are anomalous for these features; effort and value are two-sided.
_ONE_SIDED_FEATURES = ("route", "timing")

# Features are log-scaled and lie between -50 and 50, so each has at most 2,000 bins.
_BINS_PER_UNIT = 20


def rank_outlier_cases(
    headers: DataFrame, steps: DataFrame, activity: DataFrame
) -> DataFrame:
    """Rank cases within each month as `position`, most anomalous first, dropping undated cases.

    A case is assigned to the month it opened, falling back to its first step or activity. It is
    compared with all other cases on four features:

    - route: surprisal of its first stage and transitions; one rare transition outweighs many loops
    - timing: the largest deviation of any of its transition types from the stage's usual duration
    - effort: net minutes logged; a case closed with no activity gets a value just below 0
    - value: its signed amount

    A feature's rarity is 2 if one case in 100 is as extreme, 3 for one in 1,000, and so on, which
    makes all four comparable regardless of distribution. It is null if the feature is missing.
    `score` is the sum of the rarities and `main_reason` is the feature with the highest rarity.
    """
    bins = {name: floor(col(name) * _BINS_PER_UNIT) for name in OUTLIER_FEATURES}
    cases = materialise(
        _build_case_features(headers, steps, activity).withColumns(bins)
    )
    tail_scores = materialise(_compute_tail_scores(cases))
    rarity_cols = {name: f"{name}_rarity" for name in OUTLIER_FEATURES}
    for name, column in rarity_cols.items():
        feature_scores = tail_scores.filter(col("aspect") == name).select(
            "bin", "rarity"
        )
        cases = cases.join(broadcast(feature_scores.toDF(name, column)), name, "left")

    score = F.round(
        sum(coalesce(column, lit(0.0)) for column in rarity_cols.values()), 3
    )
    reasons = [
        struct(col(column).alias("rarity"), lit(name).alias("aspect"))
        for name, column in rarity_cols.items()
    ]
    scored = cases.select(
        "month", (-score).alias("order"), "case_id", *rarity_cols.values()
    )
    ranked = Timeline(materialise(scored), ["month"], ["order", "case_id"]).numbered(
        "position"
    )
    return ranked.select(
        "month",
        "position",
        "case_id",
        score.alias("score"),
        when(score > 0, greatest(*reasons)["aspect"]).alias("main_reason"),
        *rarity_cols.values(),
    )


def _compute_tail_scores(cases: DataFrame) -> DataFrame:
    """Compute `rarity` per feature and bin as -log10 of the empirical tail probability."""
    histograms = (
        cases.unpivot([], list(OUTLIER_FEATURES), "aspect", "bin")
        .dropna()
        .groupBy("aspect", "bin")
    )
    feature_window = Window.partitionBy("aspect")
    total = F.sum("count").over(feature_window)
    lower_tail, upper_tail = (
        F.sum("count").over(feature_window.orderBy(order("bin")))
        for order in (asc, desc)
    )
    two_sided_tail = least(2 * lower_tail, 2 * upper_tail, total)
    tail_count = when(col("aspect").isin(*_ONE_SIDED_FEATURES), upper_tail).otherwise(
        two_sided_tail
    )
    return histograms.count().withColumn(
        "rarity", F.round(log10(total / tail_count), 3)
    )


def _build_case_features(
    headers: DataFrame, steps: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return one row per case with its month and the four outlier features."""
    header_features = headers.groupBy("case_id").agg(
        F.min("opened_on").alias("opened_on"),
        bool_or(is_one_of("status", CLOSED_STATUSES)).alias("is_closed"),
        _signed_log(F.max("amount")).alias("value"),
    )
    activity_features = (
        activity.select("activity_id", "case_id", "activity_on", "work_minutes")
        .distinct()
        .groupBy("case_id")
        .agg(
            count("*").alias("n_entries"),
            F.min("activity_on").alias("worked_on"),
            _signed_log(F.sum("work_minutes")).alias("effort"),
        )
    )
    month = month_of(coalesce("opened_on", "started_on", "worked_on"))
    is_complete = col("is_closed") | col("is_finished")
    no_activity_effort = when(
        is_complete & col("n_entries").isNull(), -1 / _BINS_PER_UNIT
    )
    return (
        header_features.join(_score_route_and_timing(steps), "case_id", "full")
        .join(activity_features, "case_id", "full")
        .withColumn("effort", coalesce("effort", no_activity_effort))
        .select(month.alias("month"), "case_id", *OUTLIER_FEATURES)
        .dropna(subset="month")
    )


def _score_route_and_timing(steps: DataFrame) -> DataFrame:
    """Score each case's route and timing. Baselines count each transition type once per case."""
    case_transitions = materialise(aggregate_case_transitions(steps))
    start_transitions = case_transitions.groupBy("case_id").agg(
        lit(START).alias("stage"),
        min_by("stage", "first_taken").alias("next_stage"),
        lit(1).alias("n_moves"),
    )
    transitions = case_transitions.unionByName(
        materialise(start_transitions), allowMissingColumns=True
    )
    completed_transitions = transitions.dropna(subset="next_stage")
    outgoing_total = F.sum("count").over(Window.partitionBy("stage"))
    surprisals = (
        completed_transitions.groupBy("stage", "next_stage")
        .count()
        .select(
            "stage", "next_stage", log(outgoing_total / col("count")).alias("surprise")
        )
    )
    duration_stats = completed_transitions.groupBy("stage").agg(
        avg("log_hours").alias("usual"), stddev_pop("log_hours").alias("spread")
    )
    enriched = lookup_join(
        lookup_join(transitions, surprisals, ["stage", "next_stage"]),
        duration_stats,
        "stage",
    )
    z_score = try_divide(col("log_hours") - col("usual"), "spread")
    return enriched.groupBy("case_id").agg(
        F.min("first_taken.ts").cast("date").alias("started_on"),
        bool_or(is_final()).alias("is_finished"),
        log1p(F.sum(col("surprise") ** 2 * col("n_moves"))).alias("route"),
        F.max(log1p(F.abs(z_score))).alias("timing"),
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))
