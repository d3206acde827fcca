"""Estimate each factor level's effect on turnaround time, controlling for the other factors."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, log1p

from casetally.operators.cases import get_closed_cases

# Maps each factor's name in the report to the column that holds its levels.
FACTORS = {"unit": "unit_id", "segment": "segment", "channel": "channel"}

_SCHEMA = "year BIGINT, factor STRING, level STRING, n_cases BIGINT, avg_days DOUBLE, time_ratio DOUBLE"
_TOLERANCE = 1e-15
_ITERATIONS_PER_LEVEL = 20


def turnaround_effects(
    cases: DataFrame, factors: Mapping[str, str] = FACTORS
) -> DataFrame:
    """Return the case count, mean days and `time_ratio` per closing year and factor level.

    Fits one ridge regression per year of mean-centred log(1 + days) on the levels of all factors.
    The penalty is 1, which shrinks rare levels towards a ratio of 1. Null is treated as a level.

    Cases are pre-aggregated to one row per year and combination of levels. The normal equations
    are solved on those rows to machine precision with a matrix-free conjugate gradient method,
    so high-cardinality factors stay cheap.
    """
    names = list(factors)
    level_cols = [f"level_{i}" for i in range(len(names))]

    # Nested functions are pickled by value, so executors do not need this package installed.
    def solve_cg(matvec, diagonal: np.ndarray, residual: np.ndarray) -> np.ndarray:
        solution = np.zeros(len(diagonal))
        direction = residual / diagonal
        error = initial_error = residual @ direction
        for _ in range(_ITERATIONS_PER_LEVEL * len(diagonal)):
            if error <= initial_error * _TOLERANCE**2:
                return solution
            product = matvec(direction)
            step_size = error / (direction @ product)
            solution = solution + step_size * direction
            residual = residual - step_size * product
            error, prev_error = residual @ (residual / diagonal), error
            direction = residual / diagonal + error / prev_error * direction
        raise ArithmeticError("the effects on turnaround did not converge")

    def fit_year(group: pa.Table) -> pa.Table:
        encoded = [
            group[col].combine_chunks().dictionary_encode("encode")
            for col in level_cols
        ]
        sizes = np.array([len(arr.dictionary) for arr in encoded])
        factor_idx = np.repeat(np.arange(len(names)), sizes)
        level_idx = (
            np.stack([arr.indices for arr in encoded])
            + (sizes.cumsum() - sizes)[:, None]
        )
        n, days, log_days = (
            group[name].to_numpy() for name in ("n", "days", "log_days")
        )

        def sum_by_level(values: np.ndarray) -> np.ndarray:
            return np.bincount(level_idx.ravel(), np.tile(values, len(names)))

        n_cases = sum_by_level(n)
        effects = solve_cg(
            lambda x: x + sum_by_level(n * x[level_idx].sum(axis=0)),
            n_cases + 1,
            sum_by_level(log_days - n * (log_days.sum() / n.sum())),
        )
        # Only the penalty constrains constant offsets between factors, so rounding error builds up
        # there on large inputs. Re-centre so each factor's effects sum equally, as at the optimum.
        sums = np.bincount(factor_idx, effects)
        effects += ((np.average(sums, weights=1 / sizes) - sums) / sizes)[factor_idx]
        return pa.table(
            {
                "year": pa.repeat(group["year"][0], len(effects)),
                "factor": pa.array(names).take(factor_idx),
                "level": pa.concat_arrays([arr.dictionary for arr in encoded]),
                "n_cases": n_cases.astype(np.int64),
                "avg_days": sum_by_level(days) / n_cases,
                "time_ratio": np.exp(effects),
            }
        )

    year = F.year("closed_on").cast("long").alias("year")
    keys = [
        F.col(factors[name]).cast("string").alias(key)
        for name, key in zip(names, level_cols)
    ]
    totals = F.sum("days").alias("days"), F.sum(log1p("days")).alias("log_days")
    aggregated = (
        get_closed_cases(cases).groupBy(year, *keys).agg(count("*").alias("n"), *totals)
    )
    return aggregated.groupBy("year").applyInArrow(fit_year, _SCHEMA)
