"""Helpers for composing complex computations from built-in column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    from_json,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def typed_literal(value: object, ddl_type: str) -> Column:
    """Build a nested literal of the given DDL type. It is parsed once, during plan optimisation."""
    return from_json(lit(json.dumps(value)), ddl_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse it throughout `body`, including in nested lambdas."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative integers in O(n log n).

    Each step combines the array with a shifted copy of itself, doubling the shift each time.
    """

    def scan(items: Column) -> Column:
        def step(acc: Column, exponent: Column) -> Column:
            shifted = concat(array_repeat(lit(0), F.pow(2, exponent).cast("int")), acc)
            return zip_with(acc, F.slice(shifted, 1, size(acc)), combine)

        max_exponent = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), items, step)

    return let(values, scan)


def expand_struct(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the fields of a struct as columns called `names`, replacing any of the same name.

    The struct is evaluated once per row. With a plain projection, a downstream filter on one of
    its fields would be pushed down and evaluate the whole struct again.
    """
    new_names = {name.lower() for name in names}
    other_cols = [
        name.replace("`", "``") for name in df.columns if name.lower() not in new_names
    ]
    return df.select(
        *(f"`{name}`" for name in other_cols), inline(array(struct)).alias(*names)
    )
