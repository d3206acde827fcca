"""Predict, on the day a case opens, whether it will miss the service target."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, datediff, lit

from casetally.models.features import (
    as_category,
    build_feature_hasher,
    opening_features,
)
from casetally.process import TARGET_DAYS
from casetally.sources.workspace import materialise

# Ridge (L2) penalty, independent of dataset size: a unit or segment needs a few dozen cases
# before its own miss rate outweighs the overall mean.
_REGULARISATION_STRENGTH = 50.0


def with_missed_label(cases: DataFrame, target_days: int = TARGET_DAYS) -> DataFrame:
    """Add the `missed` label for cases not closed within the target; open cases count as missed."""
    is_late = datediff("closed_on", "opened_on") > target_days
    return cases.withColumn("missed", coalesce(is_late, lit(True)))


def _features() -> dict[str, Column]:
    return {**opening_features(), "unit": as_category(col("unit_id"))}


def aggregate_miss_rates(history: DataFrame) -> DataFrame:
    """Deduplicate cases and compute `n_cases` and `miss_rate` per feature combination."""
    features = _features()
    cases = (
        history.withColumns(features).select("case_id", "missed", *features).distinct()
    )
    return cases.groupBy(*features).agg(
        count("*").alias("n_cases"), avg(col("missed").cast("int")).alias("miss_rate")
    )


def fit(rates: DataFrame) -> PipelineModel:
    """Fit a logistic regression on `aggregate_miss_rates` output to avoid iterating over cases."""
    # A synthetic row (null features, 0.5 rate) allows fitting on empty or single-class history.
    prior = rates.sparkSession.range(0, 1, 1, 1).select(
        lit(1).alias("n_cases"), lit(0.5).alias("miss_rate")
    )
    training = materialise(rates.unionByName(prior, allowMissingColumns=True))
    n_cases, mean_cases = training.agg(F.sum("n_cases"), avg("n_cases")).first()
    # Normalise weights: large ones give the solver an extreme starting point and make it diverge.
    training = training.withColumn("weight", col("n_cases") / mean_cases)
    # Drop empty hash buckets, which would make the linear system singular.
    selector = VarianceThresholdSelector(outputCol="used_features")
    estimator = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="used_features",
        labelCol="miss_rate",
        weightCol="weight",
        regParam=_REGULARISATION_STRENGTH / n_cases,
        tol=0.01,
    )
    return Pipeline(
        stages=[build_feature_hasher(_features()), selector, estimator]
    ).fit(training)


def predict(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """Add `p_miss`, the probability of missing the target."""
    scored = model.transform(cases.withColumns(_features()))
    return scored.select(*cases.columns, col("prediction").alias("p_miss"))
