"""Predict the remaining processing days for in-progress cases."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    desc,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    struct,
    when,
)

from casetally.functions.columns import is_final
from casetally.functions.dates import month_of, month_range
from casetally.functions.durations import days_between, wall_clock
from casetally.models.features import (
    as_category,
    build_feature_hasher,
    opening_features,
)
from casetally.operators.steps import last_stage
from casetally.process import TARGET_DAYS
from casetally.sources.workspace import materialise


def predict_remaining_days(
    steps: DataFrame, headers: DataFrame, cutoff: date, follow_up_months: int = 3
) -> DataFrame:
    """Return `stage` and `predicted_days` for each case in progress at the start of `cutoff`.

    Only steps before the cutoff are used. The model is trained on cases that were in progress at
    earlier month ends. It is a linear regression on log(1 + days), so it estimates the median.
    The last `follow_up_months` are excluded from training, as only their fast cases have finished.
    """
    header = F.max(struct("amount", "channel", "segment", "region"))
    attrs = (
        headers.groupBy("case_id")
        .agg(header.alias("header"))
        .select("case_id", "header.*")
    )
    history = steps.filter(col("ts") < wall_clock(cutoff))
    snapshots = materialise(
        _build_month_end_snapshots(history).join(attrs, "case_id", "left")
    )

    max_as_of = least(
        "active_again", add_months(month_of(lit(cutoff)), -follow_up_months)
    )
    training = (
        snapshots.filter(col("finished_at").isNotNull())
        .withColumn("as_of", explode(month_range(add_months("month", 1), max_as_of)))
        .withColumn("label", log1p(days_between(_start_of_day("as_of"), "finished_at")))
    )
    # A synthetic row with null features and the target duration allows fitting on empty history.
    prior = steps.sparkSession.range(0, 1, 1, 1).select(
        log1p(lit(TARGET_DAYS)).alias("label")
    )
    estimator = LinearRegression(solver="normal", regParam=0.01)
    model = estimator.fit(
        _vectorise(training.unionByName(prior, allowMissingColumns=True))
    )

    current = snapshots.filter(col("active_again").isNull()).withColumn(
        "as_of", lit(cutoff)
    )
    predicted_days = greatest(expm1("prediction"), lit(0.0)).alias("predicted_days")
    return model.transform(_vectorise(current)).select(
        "case_id", "stage", predicted_days
    )


def actual_remaining_days(steps: DataFrame, cutoff: date) -> DataFrame:
    """Return the days from the start of `cutoff` to each case's first final step at or after it."""
    final_steps = steps.filter((col("ts") >= wall_clock(cutoff)) & is_final())
    actual_days = days_between(wall_clock(cutoff), F.min("ts"))
    return final_steps.groupBy("case_id").agg(actual_days.alias("actual_days"))


def _build_month_end_snapshots(steps: DataFrame) -> DataFrame:
    """Build a snapshot for each month in which a case had steps and ended unfinished.

    Each snapshot includes the case's next active month and next finish time, if any.
    """
    case_months = steps.groupBy("case_id", month_of("ts").alias("month")).agg(
        last_stage().alias("stage"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("entered_at"),
        F.min(when(is_final(), col("ts"))).alias("finished_at"),
    )
    desc_window = Window.partitionBy("case_id").orderBy(desc("month"))
    future_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return case_months.select(
        "case_id",
        "month",
        "stage",
        "entered_at",
        F.min("first_ts").over(full_window).alias("started_at"),
        F.min("month").over(future_window).alias("active_again"),
        F.min("finished_at").over(future_window).alias("finished_at"),
    ).filter(~is_final())


def _vectorise(snapshots: DataFrame) -> DataFrame:
    def age_bucket(start_col: str) -> Column:
        return floor(log2(1 + days_between(start_col, _start_of_day("as_of"))))

    features = {
        **opening_features(),
        "stage_name": as_category(col("stage")),
        "stage_and_age": concat_ws("/", "stage", age_bucket("entered_at")),
        "case_age": as_category(age_bucket("started_at")),
    }
    return build_feature_hasher(features).transform(snapshots.withColumns(features))


def _start_of_day(date_col: str) -> Column:
    return col(date_col).cast("timestamp_ntz")
