"""Reporting jobs for the backlog of open cases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.operators import backlog
from casetally.plans.defaults import HALF_YEAR_MONTH, REPORT_DAY, REPORT_MONTH
from casetally.plans.inputs import read_cases, read_headers
from casetally.plans.shared_sql import CASES_CTE, STEPS_CTE, build_months_cte
from casetally.process import TARGET_DAYS
from casetally.sources.reports import publish
from casetally.sources.tables import read_table
from casetally.sources.workspace import make_unique_path


def monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inflow, outflow and month-end backlog."""
    return backlog.monthly_backlog(read_cases(spark, data_dir))


MONTHLY_BACKLOG_SQL = f"""
WITH {CASES_CTE}, {build_months_cte("opened_in", "coalesce(closed_in, opened_in)", "usable")}
SELECT month, count(*) FILTER (opened_in = month) AS n_opened,
    count(*) FILTER (closed_in = month) AS n_closed,
    count(*) FILTER (NOT closed OR closed_in > month) AS n_backlog
FROM months JOIN usable ON opened_in <= month GROUP BY month
"""


def backlog_aging(
    spark: SparkSession, data_dir: str, report_month: date = REPORT_MONTH
) -> DataFrame:
    """Compute the month-end backlog count and total amount by region and age band."""
    return backlog.backlog_aging(read_cases(spark, data_dir, "region"), report_month)


BACKLOG_AGING_SQL = f"""
WITH {CASES_CTE}, {build_months_cte("opened_in", f"DATE '{REPORT_MONTH}'", "usable")},
waiting AS (
    SELECT month, region, amount, last_day(month) - opened_on AS age
    FROM months JOIN usable ON opened_in <= month AND (NOT closed OR closed_in > month)
)
SELECT month, region,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
        ELSE '0-30' END AS age_band,
    count(*) AS n_backlog, sum(amount)::DOUBLE AS total_amount
FROM waiting GROUP BY ALL
"""


def cohort_closure(
    spark: SparkSession, data_dir: str, report_month: date = REPORT_MONTH
) -> DataFrame:
    """Compute each monthly intake cohort's cumulative closure rate at every month end."""
    return backlog.cohort_closure(read_cases(spark, data_dir), report_month)


COHORT_CLOSURE_SQL = f"""
WITH {CASES_CTE}, {build_months_cte("opened_in", f"DATE '{REPORT_MONTH}'", "usable")}
SELECT opened_in AS month, date_diff('month', opened_in, months.month) AS months_after,
    count(*) AS n_cases, count(*) FILTER (closed_in <= months.month) AS n_closed,
    n_closed / n_cases AS share_closed
FROM months JOIN usable ON opened_in <= months.month GROUP BY opened_in, months.month
"""


def closure_curve(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY
) -> DataFrame:
    """Compute a Kaplan-Meier curve per segment: the share of cases still open by age in days."""
    return backlog.closure_curve(read_cases(spark, data_dir, "segment"), report_day)


CLOSURE_CURVE_SQL = f"""
WITH {CASES_CTE},
watched AS (
    SELECT segment, closed AND closed_on <= DATE '{REPORT_DAY}' AS finished,
        CASE WHEN finished THEN days ELSE DATE '{REPORT_DAY}' - opened_on END AS duration
    FROM usable WHERE opened_on <= DATE '{REPORT_DAY}'
),
risks AS (
    SELECT p.segment, days, count(*) AS n_at_risk,
        count(*) FILTER (finished AND duration = days) AS n_closed
    FROM (SELECT DISTINCT segment, duration AS days FROM watched WHERE finished) p
    JOIN watched w ON p.segment IS NOT DISTINCT FROM w.segment AND duration >= days
    GROUP BY p.segment, days
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY segment ORDER BY days) AS share_open
FROM risks
"""


def oldest_open_cases(
    spark: SparkSession, data_dir: str, report_day: date = REPORT_DAY, top: int = 10
) -> DataFrame:
    """Return each unit's oldest open cases with their current stage and last activity date."""
    return backlog.oldest_open_cases(
        read_headers(spark, data_dir),
        read_table(spark, data_dir, "case_activity"),
        read_table(spark, data_dir, "case_steps"),
        report_day,
        top,
    )


OLDEST_OPEN_CASES_SQL = f"""
WITH {CASES_CTE}, {STEPS_CTE},
oldest AS (
    SELECT unit_id,
        row_number() OVER (PARTITION BY unit_id ORDER BY min(opened_on), case_id) AS position,
        case_id, DATE '{REPORT_DAY}' - min(opened_on) AS age_days
    FROM cases WHERE NOT closed AND opened_on <= DATE '{REPORT_DAY}'
    GROUP BY unit_id, case_id QUALIFY position <= 10
)
SELECT *,
    (SELECT max(activity_on) FROM case_activity a WHERE a.case_id = o.case_id) AS last_activity_on,
    (SELECT arg_max(stage, step_no) FROM steps s WHERE s.case_id = o.case_id) AS current_stage
FROM oldest o
"""


def month_end_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_month: date = HALF_YEAR_MONTH,
    target_days: int = TARGET_DAYS,
) -> DataFrame:
    """Publish one month's scorecard per region, leaving other month partitions unchanged."""
    cases = read_cases(spark, data_dir, "region")
    scorecard = backlog.month_end_scorecard(cases, report_month, target_days)
    published = publish(scorecard, output_dir or make_unique_path(spark, "scorecard"))
    return published.filter(col("month") == report_month.replace(day=1))


MONTH_END_SCORECARD_SQL = f"""
WITH {CASES_CTE},
known AS (
    SELECT *, DATE '{HALF_YEAR_MONTH}' AS month FROM opened WHERE opened_in <= month
),
counts AS (
    SELECT month, region,
        count(*) FILTER (opened_in = month) AS n_cases,
        count(*) FILTER (year(opened_in) = year(month)) AS ytd_cases,
        count(*) FILTER (opened_in = month - INTERVAL 1 MONTH) AS month_ago,
        count(*) FILTER (opened_in = month - INTERVAL 1 YEAR) AS year_ago,
        count(*) FILTER (closed_in = month AND days >= 0) AS n_closed,
        count(*) FILTER (closed_in = month AND days BETWEEN 0 AND 30) AS n_in_time,
        count(*) FILTER (NOT closed OR closed_in > month) AS n_backlog
    FROM known GROUP BY month, region
)
SELECT month, region, n_cases, ytd_cases,
    (n_cases - month_ago) / nullif(month_ago, 0) AS mom_change,
    (n_cases - year_ago) / nullif(year_ago, 0) AS yoy_change,
    n_closed, n_in_time / nullif(n_closed, 0) AS share_within_target, n_backlog
FROM counts
"""
