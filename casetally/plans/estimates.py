"""Approximate aggregation jobs that trade a small, documented error for bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.operators import sketches
from casetally.plans.inputs import read_headers
from casetally.sources.reports import publish
from casetally.sources.tables import read_table
from casetally.sources.workspace import make_unique_path


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Estimate monthly, year-to-date and trailing 12-month distinct accounts per region.

    One sketch is stored per month and region, and all periods are computed from those sketches.
    With `since`, only cases from that month on are read; earlier months come from `output_dir`.
    """
    headers = read_headers(spark, data_dir, "region")
    if since is not None:
        headers = headers.filter(col("opened_on") >= since.replace(day=1))
    path = output_dir or make_unique_path(spark, "account-sketches")
    return sketches.active_accounts(
        publish(sketches.build_account_sketches(headers), path)
    )


def approx_stage_percentiles(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Estimate stage duration percentiles over a rolling window ending at each report month."""
    return sketches.stage_percentiles(read_table(spark, data_dir, "case_steps"), months)


def approx_runaway_cases(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy-hitter cases in each month's step feed that would skew its stage metrics."""
    return sketches.find_heavy_hitter_cases(
        read_table(spark, data_dir, "case_steps"), share
    )
