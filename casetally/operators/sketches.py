"""Approximate reports built from mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from casetally.functions.dates import month_of
from casetally.functions.durations import MICROS_PER_HOUR
from casetally.operators.cases import get_opened_cases
from casetally.operators.months import trailing_months_window, year_to_date_window
from casetally.operators.steps import get_completed_stays

# HyperLogLog with 2**15 registers has a standard error of about 0.6%.
HLL_REGISTER_BITS = 15

# A KLL sketch of this size has a rank error of about 0.15% at 99% confidence.
KLL_SIZE = 2_000


def build_account_sketches(cases: DataFrame) -> DataFrame:
    """Compute the case count and an HLL sketch of account ids per month and region."""
    account_cases = get_opened_cases(cases).filter(col("account_id").isNotNull())
    return account_cases.groupBy("month", "region").agg(
        count("*").alias("n_cases"),
        hll_sketch_agg("account_id", HLL_REGISTER_BITS).alias("accounts"),
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts for the month, year to date and trailing twelve months."""

    def estimate_accounts(window: WindowSpec):
        return hll_sketch_estimate(hll_union_agg("accounts").over(window))

    return sketches.select(
        "month",
        "region",
        "n_cases",
        hll_sketch_estimate("accounts").alias("accounts_month"),
        estimate_accounts(year_to_date_window(["region"])).alias("accounts_ytd"),
        estimate_accounts(trailing_months_window(11, 0, ["region"])).alias(
            "accounts_12_months"
        ),
    )


def stage_percentiles(steps: DataFrame, months: int = 12) -> DataFrame:
    """Estimate stay duration percentiles per stage over a rolling window of `months` months.

    Each stay is added once to its month's sketch; the window only merges those sketches.
    """
    window = trailing_months_window(months - 1, 0, ["stage"])
    merged = (
        get_completed_stays(steps)
        .groupBy("month", "stage")
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_bigint("micros", KLL_SIZE).alias("sketch"),
        )
        .select(
            "month",
            "stage",
            F.sum("n").over(window).alias("n_stays"),
            kll_merge_agg_bigint("sketch", KLL_SIZE).over(window).alias("sketch"),
        )
    )
    micros = kll_sketch_get_quantile_bigint("sketch", lit([0.5, 0.9, 0.95]))
    names = ("p50_hours", "p90_hours", "p95_hours")
    hours = {name: micros[index] / MICROS_PER_HOUR for index, name in enumerate(names)}
    return merged.withColumns(hours).drop("sketch")


def find_heavy_hitter_cases(steps: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all cases with at least `share` of a month's rows, and none with under half of that.

    A frequent-items sketch finds them in one scan, without shuffling a row per case. It is sized
    to keep the error below a quarter of `share`, with the threshold midway between the two bounds.
    """
    k = math.ceil(2 / share)
    max_tracked = math.ceil(20 / share)
    top_k = call_function("approx_top_k", col("case_id"), lit(k), lit(max_tracked))
    monthly = steps.groupBy(month_of("ts").alias("month")).agg(
        top_k.alias("busiest"), count("*").alias("n_month_rows")
    )
    counts = monthly.select(
        "month", inline("busiest").alias("case_id", "est_rows"), "n_month_rows"
    )
    return counts.filter(col("est_rows") >= col("n_month_rows") * (0.75 * share))
