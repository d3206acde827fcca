"""Case intake reports. All group by opening month and exclude cases with no opening date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    grouping_id,
    lit,
    month,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
    year,
)

from casetally.functions.columns import relative_change, sum_if, total_amount
from casetally.operators.cases import get_opened_cases
from casetally.operators.months import fill_months, year_to_date
from casetally.process import CLOSED_STATUSES
from casetally.sources.workspace import materialise


def monthly_volume(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the case count and total amount per opening month, optionally per group."""
    return (
        get_opened_cases(cases)
        .groupBy("month", *by)
        .agg(count("*").alias("n_cases"), total_amount())
    )


def monthly_counts(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        get_opened_cases(cases).groupBy("month", *by).agg(count("*").alias("n_cases"))
    )


def with_month_share(counts: DataFrame) -> DataFrame:
    """Add each row's `share` of its month's `n_cases`."""
    month_total = F.sum("n_cases").over(Window.partitionBy("month"))
    return counts.withColumn("share", col("n_cases") / month_total)


def monthly_status_mix(cases: DataFrame) -> DataFrame:
    """Break down monthly intake by current status, as counts and shares."""
    return with_month_share(monthly_counts(cases, ["status"]))


def monthly_trend(volume: DataFrame) -> DataFrame:
    """Compute month-on-month, year-on-year and year-to-date intake from `monthly_volume` output.

    Missing months are filled first, so a lag of 12 rows is always one year.
    """
    window = Window.orderBy("month")
    return fill_months(volume.select("month", "n_cases"), ["n_cases"]).select(
        "month",
        "n_cases",
        relative_change("n_cases", F.lag("n_cases", 1).over(window)).alias(
            "mom_change"
        ),
        relative_change("n_cases", F.lag("n_cases", 12).over(window)).alias(
            "yoy_change"
        ),
        year_to_date("n_cases").alias("ytd_cases"),
    )


def cumulative_volume(cases: DataFrame) -> DataFrame:
    """Return `monthly_volume` with missing months filled and a year-to-date count added."""
    filled = fill_months(monthly_volume(cases), ["n_cases"])
    return filled.withColumn("ytd_cases", year_to_date("n_cases"))


def monthly_breakdown(
    cases: DataFrame, dims: Sequence[str] = ("region", "segment")
) -> DataFrame:
    """Roll up monthly volume by `dims`, with a subtotal for each prefix and a monthly total.

    `level` is the grouping ID, with a bit set per rolled-up dimension. It distinguishes subtotals
    from null values: with two dimensions, 0 is detail, 1 a subtotal and 3 the monthly total.
    """
    detail = (
        get_opened_cases(cases)
        .groupBy("month", *dims)
        .agg(count("*").alias("n_cases"), F.sum("amount").alias("amount"))
    )
    grouping_sets = [["month", *dims[:depth]] for depth in range(len(dims) + 1)]
    return detail.groupingSets(grouping_sets, "month", *dims).agg(
        grouping_id().alias("level"), F.sum("n_cases").alias("n_cases"), total_amount()
    )


def regional_progress(
    cases: DataFrame, closed_statuses: Sequence[str] = CLOSED_STATUSES
) -> DataFrame:
    """Return monthly intake per region, with its closed case count and mean days to close."""
    days = datediff("closed_on", "opened_on")
    days_to_close = when(col("status").isin(*closed_statuses) & (days >= 0), days)
    return (
        get_opened_cases(cases)
        .groupBy("month", "region")
        .agg(
            count("*").alias("n_cases"),
            total_amount(),
            count(days_to_close).alias("n_finished"),
            avg(days_to_close).alias("avg_days"),
        )
    )


def pivot_intake_by_month(cases: DataFrame) -> DataFrame:
    """Pivot intake to one row per year and region and one column per month, `m01` to `m12`."""
    month_cols = [
        sum_if(month("month") == month_num, "n_cases").alias(f"m{month_num:02d}")
        for month_num in range(1, 13)
    ]
    by_year = monthly_counts(cases, ["region"]).groupBy(
        year("month").cast("long").alias("year"), "region"
    )
    return by_year.agg(*month_cols, F.sum("n_cases").alias("n_cases"))


def top_accounts(cases: DataFrame, accounts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top accounts by case count, with their cumulative share of the month.

    Each task emits only its local `top_n` per month, so no single task sorts a whole month.
    The ranking is materialised, so `accounts` is filtered at scan time.
    """
    account_cases = cases.filter(col("account_id").isNotNull())
    rank_window = Window.partitionBy("month").orderBy(desc("n_cases"), "account_id")
    ranked = materialise(
        monthly_volume(account_cases, ["account_id"])
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .withColumn("n_so_far", F.sum("n_cases").over(rank_window))
        .join(
            monthly_counts(account_cases).withColumnRenamed("n_cases", "n_month"),
            "month",
        )
    )
    names = accounts.select("account_id", "account_name").join(
        ranked, "account_id", "left_semi"
    )
    return ranked.join(names, "account_id", "left").select(
        "month",
        col("position").cast("long"),
        "account_id",
        "account_name",
        "n_cases",
        "total_amount",
        (col("n_so_far") / col("n_month")).alias("cumulative_share"),
    )


def unusual_intake_months(
    cases: DataFrame, lookback_months: int = 12, z_limit: float = 3.0
) -> DataFrame:
    """Build a control chart of each region's intake share against the preceding months."""
    lag = col("lag")
    lagged_counts = monthly_counts(cases, ["region"]).withColumn(
        "lag", explode(sequence(lit(0), lit(lookback_months)))
    )
    region_counts = lagged_counts.groupBy(
        add_months("month", lag).alias("month"), "region"
    ).agg(
        sum_if(lag == 0, "n_cases").alias("n_cases"),
        sum_if(lag > 0, "n_cases").alias("n_history"),
    )
    month_window = Window.partitionBy("month")
    shares = region_counts.withColumns(
        {
            "n_month": F.sum("n_cases").over(month_window),
            "share": try_divide("n_history", F.sum("n_history").over(month_window)),
        }
    )
    expected = col("n_month") * col("share")
    stddev = sqrt(expected * (1 - col("share")))
    z_score = F.round(try_divide(col("n_cases") - expected, stddev), 4)
    return shares.filter(col("n_month") > 0).select(
        "month",
        "region",
        "n_cases",
        expected.alias("expected_cases"),
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) > z_limit, lit(False)).alias("unusual"),
    )
