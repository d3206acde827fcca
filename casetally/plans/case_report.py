"""End-to-end pipeline for the monthly case report, from raw tables to published output."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casetally.functions.dates import last_day_of
from casetally.operators.backlog import monthly_backlog
from casetally.operators.intake import (
    monthly_breakdown,
    monthly_status_mix,
    monthly_trend,
    monthly_volume,
)
from casetally.operators.months import fill_months, year_to_date
from casetally.operators.quality import audit_cases
from casetally.operators.turnaround import monthly_turnaround
from casetally.parallel import run_concurrently
from casetally.plans.defaults import REPORT_MONTH, SECOND_HALF_START
from casetally.plans.inputs import read_cases, read_headers
from casetally.plans.shared_sql import CASES_CTE, build_months_cte
from casetally.process import CLOSED_STATUSES, TARGET_DAYS
from casetally.sources.reports import publish, overwrite_partitions, write_report
from casetally.sources.schemas import CASE_COLUMNS
from casetally.sources.workspace import materialise, make_unique_path


def case_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
    target_days: int = TARGET_DAYS,
) -> DataFrame:
    """Build and audit the cases, publish the six case reports, and return an overview of them.

    Writes the audit, volume, status_mix, turnaround, backlog, trend and breakdown subdirectories
    of `output_dir`. A rerun overwrites only the month partitions present in its output.
    """
    path = output_dir or make_unique_path(spark, "case-report")
    enriched = read_cases(
        spark, data_dir, "segment", "region", closed_statuses=closed_statuses
    )
    cases = materialise(enriched.select(*CASE_COLUMNS))
    overwrite_partitions(audit_cases(cases, closed_statuses), f"{path}/audit", ["rule"])
    reports = {
        "volume": monthly_volume(cases),
        "status_mix": monthly_status_mix(cases),
        "turnaround": monthly_turnaround(cases, target_days),
        "backlog": monthly_backlog(cases, closed_statuses),
        "trend": monthly_trend(monthly_volume(cases)),
        "breakdown": monthly_breakdown(cases),
    }
    write_jobs = (
        partial(publish, report, f"{path}/{name}") for name, report in reports.items()
    )
    return build_overview(dict(zip(reports, run_concurrently(spark, *write_jobs))))


def build_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the published reports' key metrics for every month in their overall date range."""
    unassigned = (col("level") == 0) & (
        col("region").isNull() | col("segment").isNull()
    )
    dfs = [
        reports["volume"],
        reports["breakdown"]
        .filter(unassigned)
        .select("month", col("n_cases").alias("n_unplaced")),
        reports["backlog"].select("month", "n_opened", "n_closed"),
        reports["turnaround"].select("month", "avg_days"),
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    agg_exprs = [
        F.sum(name).alias(name) for name in combined.columns if name != "month"
    ]
    count_cols = ["n_cases", "n_unplaced", "n_opened", "n_closed"]
    running_backlog = F.sum(col("n_opened") - col("n_closed")).over(
        Window.orderBy("month")
    )
    return fill_months(combined.groupBy("month").agg(*agg_exprs), count_cols).select(
        "month",
        "n_cases",
        "total_amount",
        "n_unplaced",
        year_to_date("n_cases").alias("ytd_cases"),
        "n_opened",
        "n_closed",
        running_backlog.alias("n_backlog"),
        "avg_days",
    )


CASE_REPORT_SQL = f"""
WITH {CASES_CTE}, {build_months_cte("opened_in", "greatest(opened_in, closed_in)", "opened")}
SELECT month, count(*) FILTER (opened_in = month) AS n_cases,
    (sum(amount) FILTER (opened_in = month))::DOUBLE AS total_amount,
    count(*) FILTER (opened_in = month AND (segment IS NULL OR region IS NULL)) AS n_unplaced,
    count(*) FILTER (year(opened_in) = year(month)) AS ytd_cases,
    count(*) FILTER (opened_in = month AND (NOT closed OR days >= 0)) AS n_opened,
    count(*) FILTER (closed_in = month AND days >= 0) AS n_closed,
    count(*) FILTER (NOT closed OR closed_in > month) AS n_backlog,
    avg(days) FILTER (closed_in = month AND days >= 0) AS avg_days
FROM months JOIN opened ON opened_in <= month GROUP BY month
"""


def provisional_then_final_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_final_month: date = SECOND_HALF_START,
    last_final_month: date = REPORT_MONTH,
) -> DataFrame:
    """Publish the volume of closed cases, then overwrite a range of months with their full volume.

    `run_no` identifies the run that wrote each month. The second run leaves partitions outside
    the range unchanged.
    """
    path = output_dir or make_unique_path(spark, "volume")
    headers = read_headers(spark, data_dir)
    closed = headers.filter(col("status").isin(*CLOSED_STATUSES))
    write_report(monthly_volume(closed).withColumn("run_no", lit(1).cast("long")), path)

    in_range = col("opened_on").between(
        first_final_month.replace(day=1), last_day_of(last_final_month)
    )
    final_volume = monthly_volume(headers.filter(in_range))
    return publish(final_volume.withColumn("run_no", lit(2).cast("long")), path)


PROVISIONAL_THEN_FINAL_VOLUME_SQL = f"""
WITH {CASES_CTE}
SELECT opened_in AS month, count(*) AS n_cases, sum(amount)::DOUBLE AS total_amount,
    1 + (opened_in BETWEEN DATE '{SECOND_HALF_START}' AND DATE '{REPORT_MONTH}')::BIGINT AS run_no
FROM opened WHERE closed OR run_no = 2 GROUP BY opened_in
"""
