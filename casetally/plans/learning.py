"""Jobs that fit models to historical cases. Predictions include the actual outcome where known."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.models import (
    clusters,
    discovery,
    forecasts,
    outcome_odds,
    outliers,
    remaining_days,
    target_miss,
    turnaround_effects,
)
from casetally.operators.cases import has_valid_dates
from casetally.plans.defaults import FULL_RECORDS_FROM, SECOND_HALF_START
from casetally.plans.inputs import read_cases, read_headers
from casetally.process import TARGET_DAYS
from casetally.sources.tables import read_table


def predict_target_miss(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = date(2023, 12, 1),
    score_from: date = date(2024, 1, 1),
    score_through: date = date(2024, 11, 30),
    target_days: int = TARGET_DAYS,
) -> DataFrame:
    """Predict each new case's probability of missing the target from features known at opening.

    To avoid label leakage, leave `target_days` between `learn_before` and `score_from`, so that
    every training label is final before the first prediction.
    """
    valid_cases = read_cases(spark, data_dir, "segment", "region").filter(
        has_valid_dates()
    )
    labelled_cases = target_miss.with_missed_label(valid_cases, target_days)
    model = target_miss.fit(
        target_miss.aggregate_miss_rates(
            labelled_cases.filter(col("opened_on") < learn_before)
        )
    )
    cases_to_score = labelled_cases.filter(
        col("opened_on").between(score_from, score_through)
    )
    return target_miss.predict(model, cases_to_score).select(
        "case_id", "opened_on", "missed", "p_miss"
    )


def predict_remaining_days(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = SECOND_HALF_START,
    follow_up_months: int = 3,
) -> DataFrame:
    """Predict the remaining days for each case in progress at the start of the `cutoff` date."""
    steps = read_table(spark, data_dir, "case_steps")
    headers = read_headers(spark, data_dir, "segment", "region")
    return (
        remaining_days.predict_remaining_days(steps, headers, cutoff, follow_up_months)
        .join(remaining_days.actual_remaining_days(steps, cutoff), "case_id", "left")
        .select("case_id", "stage", "actual_days", "predicted_days")
    )


def forecast_intake(
    spark: SparkSession,
    data_dir: str,
    since: date = FULL_RECORDS_FROM,
    origin: date = SECOND_HALF_START,
    horizon: int = 6,
) -> DataFrame:
    """Forecast each region's monthly intake and return it alongside the actuals."""
    cases = read_headers(spark, data_dir, "region")
    return forecasts.forecast_intake(cases, since, origin, horizon)


def forecast_backlog(
    spark: SparkSession,
    data_dir: str,
    origin: date = SECOND_HALF_START,
    horizon: int = 6,
    history_months: int = 24,
    old_age: int = 6,
) -> DataFrame:
    """Forecast the month-end backlog for staff planning and return it alongside the actuals."""
    cases = read_cases(spark, data_dir)
    return forecasts.forecast_backlog(cases, origin, horizon, history_months, old_age)


def cluster_case_handling(
    spark: SparkSession, data_dir: str, n_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster cases into handling patterns by time spent in each stage."""
    steps = read_table(spark, data_dir, "case_steps")
    return clusters.cluster_case_handling(steps, n_clusters, seed)


def stage_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outcome probabilities per stage from each year's stage transitions."""
    return outcome_odds.stage_outcome_odds(read_table(spark, data_dir, "case_steps"))


def turnaround_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit, segment and channel effects on turnaround per year, all else being equal."""
    return turnaround_effects.turnaround_effects(read_cases(spark, data_dir, "segment"))


def unusual_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's cases by outlier score, based on route, timing, effort and value."""
    table_names = ("case_headers", "case_steps", "case_activity")
    return outliers.rank_outlier_cases(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def discover_process_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover a readable process model with choices and loops, filtering out noise."""
    return discovery.discover_process_model(read_table(spark, data_dir, "case_steps"))
