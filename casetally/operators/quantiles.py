"""Exact quantiles of groups that are too large to sort or hold in one task."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, shiftright, when

from casetally.operators.joins import null_safe_join
from casetally.sources.workspace import materialise

# Column holding a group's row count, for use in rank expressions.
GROUP_SIZE = "group_size"

_DIGIT_BITS = 16
_SHIFTS = (2 * _DIGIT_BITS, _DIGIT_BITS, 0)


def values_at_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's size and the integer `value_col` at each of the zero-based `ranks`.

    Uses radix selection. A histogram of the leading bits identifies the buckets containing the
    target ranks. Only those buckets are subdivided, each into at most 65,536, until a bucket
    represents a single value. Windows therefore run over histograms rather than input rows.
    `df` is scanned once per digit, and `value_col` must not contain nulls.
    """
    contains_rank = {
        name: (col("_before") <= rank) & (rank < col("_before") + col("count"))
        for name, rank in ranks.items()
    }
    is_target = array_contains(array(*contains_rank.values()), True)

    def count_preceding_rows(*partition_cols: str) -> Column:
        window = Window.partitionBy(*by, *partition_cols).orderBy("_cell")
        return F.sum("count").over(window) - col("count")

    def to_bucket(shift: int) -> Column:
        return shiftright(value_col, shift).alias("_cell")

    buckets = df.groupBy(*by, to_bucket(_SHIFTS[0])).count()
    buckets = buckets.withColumns(
        {
            GROUP_SIZE: F.sum("count").over(Window.partitionBy(*by)),
            "_before": count_preceding_rows(),
        }
    )
    for coarse, fine in pairwise(_SHIFTS):
        targets = materialise(buckets.filter(is_target).drop("count"))
        buckets = (
            null_safe_join(
                df.select(*by, value_col, to_bucket(coarse)), targets, [*by, "_cell"]
            )
            .groupBy(*by, GROUP_SIZE, "_before", to_bucket(fine))
            .count()
            .withColumn("_before", col("_before") + count_preceding_rows("_before"))
        )

    values = [
        F.max(when(cond, col("_cell"))).alias(name)
        for name, cond in contains_rank.items()
    ]
    return (
        buckets.filter(is_target)
        .groupBy(*by)
        .agg(F.max(GROUP_SIZE).alias(GROUP_SIZE), *values)
    )
