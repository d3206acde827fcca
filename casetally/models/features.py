"""Features available when a case opens, encoded for the linear models."""

from collections.abc import Iterable

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log10, when

from casetally.functions.text import normalise_text

# Small enough for the solvers that need only one or a few passes over the data.
_N_FEATURES = 512


def as_category(value: Column) -> Column:
    """Cast a value to a categorical string, mapping null to the empty-string category."""
    return coalesce(value.cast("string"), lit(""))


def opening_features() -> dict[str, Column]:
    """Return feature expressions for value, channel, segment and region.

    The log amount is rounded so that cases can be pre-aggregated by feature combination before
    fitting. Its order of magnitude is also a categorical feature, which captures missing and
    placeholder amounts.
    """
    log_amount = when(col("amount") > 0, log10("amount"))
    return {
        "value": coalesce(F.round(log_amount, 1), lit(0.0)),
        "value_order": as_category(floor(log_amount)),
        "channel_name": as_category(col("channel")),
        "segment_name": as_category(normalise_text("segment")),
        "region_name": as_category(col("region")),
    }


def build_feature_hasher(input_cols: Iterable[str]) -> FeatureHasher:
    """Build a hasher that outputs `features`. It needs no vocabulary and handles unseen values."""
    return FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=_N_FEATURES
    )
