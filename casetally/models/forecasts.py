"""Intake and backlog forecasts, reported alongside actuals.

Both are fitted only on months before `origin`, using monthly counts rather than individual cases.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    product,
    try_divide,
    when,
)

from casetally.functions.columns import sum_if
from casetally.functions.dates import month_of, month_range, months_apart
from casetally.operators.cases import has_valid_dates
from casetally.operators.intake import monthly_counts
from casetally.operators.joins import null_safe_join
from casetally.sources.workspace import materialise

# Monthly exponential decay factor for weighting each region's share of the intake.
_SHARE_DECAY = 0.9


def _explode_forecast_months(origin: date, horizon: int) -> Column:
    return explode(month_range(lit(origin), add_months(lit(origin), horizon - 1)))


def forecast_total_intake(history: DataFrame, origin: date, horizon: int) -> DataFrame:
    """Forecast total monthly intake as `expected`, from historical `n_cases` per `month`.

    Each forecast averages the same calendar month of earlier years, compounded by the latest
    year-on-year growth. It falls back to the monthly mean if the history has no such month.
    """
    global_window = Window.partitionBy()
    months_ago = col("ago")
    span = col("span")
    n_cases = col("n_cases")
    comparable_months = least(span - 12, lit(12))

    def sum_period_cases(start_lag: int) -> Column:
        in_period = months_ago.between(start_lag, start_lag + comparable_months - 1)
        return F.sum(when(in_period, n_cases).otherwise(0)).over(global_window)

    month_pairs = (
        history.groupBy(months_apart("month", lit(origin)).alias("ago"))
        .agg(F.sum(n_cases).alias("n_cases"))
        .withColumn("span", F.max(months_ago).over(global_window))
        .withColumn("growth", (sum_period_cases(1) + 1) / (sum_period_cases(13) + 1))
        .withColumn("month", _explode_forecast_months(origin, horizon))
    )
    months_ahead = months_apart(lit(origin), "month")
    lag_years = (months_ago + months_ahead) / 12
    projected_sum = sum_if(
        lag_years == floor(lag_years), n_cases * F.pow("growth", lag_years)
    )
    seasonal_mean = try_divide(projected_sum, F.max(floor((span + months_ahead) / 12)))
    expected = coalesce(seasonal_mean, F.sum(n_cases) / F.max(span))
    return month_pairs.groupBy("month").agg(expected.alias("expected"))


def forecast_intake(
    cases: DataFrame, since: date, origin: date, horizon: int = 6
) -> DataFrame:
    """Forecast intake per region for `horizon` months from `origin`.

    Uses cases opened on or after `since`. Small regions are too noisy to estimate their own
    seasonality, so the total is forecast and then allocated top-down.
    """
    origin = origin.replace(day=1)
    counts = materialise(
        monthly_counts(cases.filter(col("opened_on") >= since), ["region"])
    )
    history = counts.filter(col("month") < origin)
    weight = col("n_cases") * F.pow(
        lit(_SHARE_DECAY), months_apart("month", lit(origin))
    )
    shares = (
        history.groupBy("region")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("month", _explode_forecast_months(origin, horizon))
        .withColumn(
            "share", col("weight") / F.sum("weight").over(Window.partitionBy("month"))
        )
    )
    forecasts = shares.join(forecast_total_intake(history, origin, horizon), "month")
    return null_safe_join(forecasts, counts, ["month", "region"], "left").select(
        "month",
        "region",
        coalesce("n_cases", lit(0)).alias("actual_cases"),
        (col("expected") * col("share")).alias("forecast_cases"),
    )


def forecast_backlog(
    cases: DataFrame,
    origin: date,
    horizon: int = 6,
    history_months: int = 24,
    age_cap: int = 6,
) -> DataFrame:
    """Forecast the month-end backlog for `horizon` months from `origin`.

    Cases open at the origin and the forecast intake are reduced each month by age-specific
    closure rates, estimated from the `history_months` before the origin. Cases aged `age_cap`
    months or more share one rate.
    """
    origin = origin.replace(day=1)
    opened_in = col("opened_in")
    closed_in = col("closed_in")
    month = col("month")
    cohorts = materialise(
        cases.filter(has_valid_dates())
        .groupBy(
            month_of("opened_on").alias("opened_in"),
            month_of("closed_on").alias("closed_in"),
        )
        .agg(count("*").alias("n_cases"))
    )
    censored_cohorts = cohorts.filter(opened_in < origin).withColumn(
        "closed_in", when(closed_in < origin, closed_in)
    )
    history_start = add_months(lit(origin), -history_months)
    age = least(months_apart(opened_in, month), lit(age_cap))

    observation_end = coalesce(closed_in, add_months(lit(origin), -1))
    closure_rates = (
        censored_cohorts.withColumn(
            "month",
            explode(month_range(greatest(opened_in, history_start), observation_end)),
        )
        .groupBy(age.alias("age"))
        .agg((sum_if(month == closed_in, "n_cases") / F.sum("n_cases")).alias("rate"))
    )
    past_intake = censored_cohorts.filter(opened_in >= history_start).withColumnRenamed(
        "opened_in", "month"
    )
    future_intake = forecast_total_intake(past_intake, origin, horizon).toDF(
        "opened_in", "n_cases"
    )
    initial_backlog = censored_cohorts.filter(closed_in.isNull()).select(
        "opened_in", "n_cases"
    )

    cohort_window = Window.partitionBy("opened_in").orderBy("month")
    survival_prob = product(1 - coalesce("rate", lit(0.0))).over(cohort_window)
    forecast = (
        initial_backlog.unionByName(future_intake)
        .groupBy("opened_in")
        .agg(F.sum("n_cases").alias("n_cases"))
        .withColumn("month", _explode_forecast_months(origin, horizon))
        .filter(month >= opened_in)
        .withColumn("age", age)
        .join(closure_rates, "age", "left")
        .select("month", (col("n_cases") * survival_prob).alias("forecast"))
    )
    actual = (
        cohorts.withColumn("month", _explode_forecast_months(origin, horizon))
        .filter((opened_in <= month) & (closed_in.isNull() | (closed_in > month)))
        .select("month", col("n_cases").alias("actual"))
    )
    month_spine = cases.sparkSession.range(0, 1, 1, 1).select(
        _explode_forecast_months(origin, horizon).alias("month"),
        lit(0).alias("actual"),
        lit(0.0).alias("forecast"),
    )
    return (
        month_spine.unionByName(actual, allowMissingColumns=True)
        .unionByName(forecast, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.sum("actual").alias("actual_backlog"),
            F.sum("forecast").alias("forecast_backlog"),
        )
    )
