"""Skew-resistant window operations for keys that may hold a large share of the table.

A window over `case_id` sorts each case in one task, and a catch-all case can be too large for any
task. A `Timeline` range-partitions skewed keys into slices and windows over key and slice instead.

Slice boundaries (cuts) are actual rows. Each one starts a slice and is duplicated at the end of
the previous slice, so every row's successor is in its own slice: the data is shuffled once and
needs no merge step. Other duplicates of a boundary row are dropped before the shuffle. This also
removes skew from a heavily duplicated row, because such a row is bound to be sampled as a boundary.

The choice of boundaries affects only load balancing across tasks, never the result.
"""

from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

# Slice ID column: 1, 2, ... in sort order if the row's key is split, otherwise UNCUT.
SLICE = "_slice"
UNCUT = 0

SLICE_ROWS_SETTING = "spark.casetally.sliceRows"
DEFAULT_SLICE_ROWS = 20_000

# Maximum number of boundaries; the slice size scales with the table to stay within it. This bounds
# the size of everything that this module collects or broadcasts.
MAX_CUTS = 65_535

_DRAWS_PER_SLICE = 8
_CLOSING = "_closing"
_CUTS = "_cuts"


class Timeline:
    """Rows partitioned by `key` and sorted by `order`.

    Key and order columns must be non-null. Rows that match on both are treated as duplicates.

    Computing the slice boundaries evaluates `df` eagerly, so select only the required columns,
    or materialise the input if it is expensive to compute.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], order: Sequence[str]):
        self._key = list(key)
        self._order = list(order)
        self.window = Window.partitionBy(*key, SLICE).orderBy(*order)
        self.so_far = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self._cuts, self._most_cuts = self._choose_cuts(df)
        self.rows = self._assign_slices(df)

    def with_next(self, *columns: str) -> DataFrame:
        """Deduplicate rows and add `next_<column>` lead values; null for a key's last row."""
        df = self.rows.withColumn(_CLOSING, lit(False))
        if self._cuts is not None:
            df = df.unionByName(self._cut_rows(1).withColumn(_CLOSING, lit(True)))
        lead_cols = {
            f"next_{name}": lead(name).over(self.window)
            for name in [*self._order, *columns]
        }
        is_duplicate = lit(True)
        for name in self._order:
            is_duplicate &= col(name).eqNullSafe(col(f"next_{name}"))
        deduplicated = df.withColumns(lead_cols).filter(~col(_CLOSING) & ~is_duplicate)
        return deduplicated.select(
            *self.rows.columns, *[f"next_{name}" for name in columns]
        )

    def with_previous(self, df: DataFrame, column: str) -> DataFrame:
        """Add `previous_<column>` to the result of `with_next`; null for a key's first row."""
        output_col = f"previous_{column}"
        seeded = self._carry(df, output_col, max_by(column, struct(*self._order)), last)
        is_first = F.row_number().over(self.window) == 1
        previous = when(is_first, col(output_col)).otherwise(
            lag(column).over(self.window)
        )
        return seeded.withColumn(output_col, previous)

    def with_running_max(
        self, df: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the running maximum of `column` per key to the result of `with_next`."""
        seeded = self._carry(df, output_col, F.max(column), F.max)
        return seeded.withColumn(
            output_col, greatest(output_col, F.max(column).over(self.so_far))
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based row number per key. The input must not contain duplicates."""
        seeded = self._carry(self.rows, output_col, count("*"), F.sum)
        row_number = coalesce(output_col, lit(0)) + F.row_number().over(self.window)
        return seeded.withColumn(output_col, row_number.cast("long")).drop(SLICE)

    def _carry(
        self,
        df: DataFrame,
        output_col: str,
        slice_agg: Column,
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add `output_col` by applying `combine` to the `slice_agg` of all preceding slices."""
        if self._cuts is None:
            return df.withColumn(output_col, lit(None))
        key_window = Window.partitionBy(*self._key).orderBy(SLICE)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = (
            self.rows.filter(col(SLICE) != UNCUT)
            .groupBy(*self._key, SLICE)
            .agg(slice_agg.alias(output_col))
            .withColumn(output_col, combine(output_col).over(preceding_window))
        )
        return df.join(broadcast(prefix_aggs), [*self._key, SLICE], "left")

    def _choose_cuts(self, df: DataFrame) -> tuple[DataFrame | None, int]:
        """Return the sorted boundaries of each skewed key and the maximum boundary count per key.

        Returns `(None, 0)` if no key needs splitting. Rows are sampled at random, and every nth
        sampled row within a key becomes a boundary. The sample only determines the boundaries,
        so capping its size does not drop rows from any result.
        """
        spark = df.sparkSession
        row_count = df.count()
        target_slice_rows = int(
            spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        slice_rows = max(target_slice_rows, 2 * row_count // MAX_CUTS)
        stride = min(_DRAWS_PER_SLICE, slice_rows)
        sample = df.sample(stride / slice_rows, seed=0).limit(stride * MAX_CUTS)
        rank = F.row_number().over(Window.partitionBy(*self._key).orderBy(*self._order))
        value_cols = [name for name in df.columns if name not in self._key]
        bound = struct(
            struct(*self._order).alias("place"), struct(*value_cols).alias("row")
        )
        bounds = (
            sample.select(
                *self._key, bound.alias("cut"), (rank % stride == 0).alias("chosen")
            )
            .filter("chosen")
            .distinct()
            .groupBy(*self._key)
            .agg(sort_array(collect_list("cut")).alias(_CUTS))
        )
        arrow_bounds = bounds.toArrow()
        if arrow_bounds.num_rows == 0:
            return None, 0
        max_bounds_per_key = pc.max(pc.list_value_length(arrow_bounds[_CUTS])).as_py()
        return spark.createDataFrame(arrow_bounds, bounds.schema), max_bounds_per_key

    def _assign_slices(self, df: DataFrame) -> DataFrame:
        if self._cuts is None:
            return df.withColumn(SLICE, lit(UNCUT))

        bounds = self._cuts.select(*self._key, col(_CUTS)["place"].alias(_CUTS))
        indexed = df.join(broadcast(bounds), self._key, "left").withColumn(
            "_place", when(col(_CUTS).isNotNull(), struct(*self._order))
        )

        # Binary search for the index of the last boundary at or before the row, or -1 if none.
        sort_key, index = col("_place"), col("_index")
        bound = get(_CUTS, index)
        stride = 1 << (self._most_cuts.bit_length() - 1)
        indexed = indexed.withColumn("_index", lit(stride - 1))
        while stride:
            stride //= 2
            offset = when(bound <= sort_key, stride).otherwise(-max(stride, 1))
            indexed = indexed.withColumn("_index", index + offset)

        # Drop rows equal to a boundary by exploding an empty array. A filter is equivalent, but
        # predicate pushdown would inline each step of the binary search into the next.
        slice_ids = (
            when(sort_key.isNull(), array(lit(UNCUT)))
            .when(bound == sort_key, array())
            .otherwise(array(index + 2))
        )
        non_boundary_rows = indexed.select(*df.columns, explode(slice_ids).alias(SLICE))
        return non_boundary_rows.unionByName(self._cut_rows(2))

    def _cut_rows(self, first_slice: int) -> DataFrame:
        """Explode each key's boundaries into rows with consecutive slice IDs from `first_slice`."""
        bounds = self._cuts.select(
            *self._key, posexplode(_CUTS).alias("_index", "_cut")
        )
        return bounds.select(
            *self._key, "_cut.row.*", (col("_index") + first_slice).alias(SLICE)
        )
