"""Case intake reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from casetally.operators import hierarchy, intake
from casetally.plans.inputs import read_headers
from casetally.plans.shared_sql import CASES_CTE, build_months_cte
from casetally.sources.extracts import write_delimited_text
from casetally.sources.tables import read_table
from casetally.sources.workspace import materialise, make_unique_path


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total amount of cases opened each month."""
    return intake.monthly_volume(read_headers(spark, data_dir))


MONTHLY_VOLUME_SQL = f"""
WITH {CASES_CTE}
SELECT opened_in AS month, count(*) AS n_cases, sum(amount)::DOUBLE AS total_amount
FROM opened GROUP BY ALL
"""


def monthly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case counts and shares by current status for each intake month."""
    return intake.monthly_status_mix(read_headers(spark, data_dir))


MONTHLY_STATUS_MIX_SQL = f"""
WITH {CASES_CTE}
SELECT opened_in AS month, status, count(*) AS n_cases,
    count(*) / sum(count(*)) OVER (PARTITION BY opened_in) AS share
FROM opened GROUP BY opened_in, status
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year intake changes, and year-to-date totals."""
    return intake.monthly_trend(monthly_volume(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH {CASES_CTE}, {build_months_cte("opened_in", "opened_in", "opened")},
counts AS (
    SELECT month,
        count(*) FILTER (opened_in = month) AS n_cases,
        count(*) FILTER (opened_in = month - INTERVAL 1 MONTH) AS month_ago,
        count(*) FILTER (opened_in = month - INTERVAL 1 YEAR) AS year_ago,
        count(*) FILTER (year(opened_in) = year(month)) AS ytd_cases
    FROM months JOIN opened ON opened_in <= month GROUP BY month
)
SELECT month, n_cases, (n_cases - month_ago) / nullif(month_ago, 0) AS mom_change,
    (n_cases - year_ago) / nullif(year_ago, 0) AS yoy_change, ytd_cases
FROM counts
"""


def monthly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intake by region and segment, with region subtotals and monthly totals."""
    return intake.monthly_breakdown(read_headers(spark, data_dir, "region", "segment"))


MONTHLY_BREAKDOWN_SQL = f"""
WITH {CASES_CTE}
SELECT opened_in AS month, region, segment, grouping(region, segment)::BIGINT AS level,
    count(*) AS n_cases, sum(amount)::DOUBLE AS total_amount
FROM opened GROUP BY opened_in, ROLLUP (region, segment)
"""


def top_accounts(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each month's top accounts by case count, with their cumulative share of intake."""
    accounts = read_table(spark, data_dir, "accounts")
    return intake.top_accounts(read_headers(spark, data_dir), accounts, top)


TOP_ACCOUNTS_SQL = f"""
WITH {CASES_CTE},
sent AS (
    SELECT opened_in AS month, account_id, count(*) AS n_cases, sum(amount)::DOUBLE AS total_amount
    FROM opened WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT month, row_number() OVER ranking AS position, account_id, account_name, n_cases,
    total_amount,
    sum(n_cases) OVER ranking / sum(n_cases) OVER (PARTITION BY month) AS cumulative_share
FROM sent LEFT JOIN accounts USING (account_id)
WINDOW ranking AS (PARTITION BY month ORDER BY n_cases DESC, account_id)
QUALIFY position <= 10
"""


def unusual_intake_months(
    spark: SparkSession, data_dir: str, z_limit: float = 3.0
) -> DataFrame:
    """Flag the months in which a region's share of intake falls outside its control limits."""
    return intake.unusual_intake_months(
        read_headers(spark, data_dir, "region"), z_limit=z_limit
    )


UNUSUAL_INTAKE_MONTHS_SQL = f"""
WITH {CASES_CTE},
counts AS (
    SELECT month, region, count(*) FILTER (opened_in = month) AS n_cases,
        count(*) FILTER (opened_in < month) AS n_history
    FROM (SELECT DISTINCT opened_in AS month FROM opened)
    JOIN opened ON opened_in BETWEEN month - INTERVAL 12 MONTH AND month
    GROUP BY month, region
),
shares AS (
    SELECT *, sum(n_cases) OVER same AS n, n_history / nullif(sum(n_history) OVER same, 0) AS p
    FROM counts WINDOW same AS (PARTITION BY month)
)
SELECT month, region, n_cases, n * p AS expected_cases,
    round((n_cases - n * p) / nullif(sqrt(n * p * (1 - p)), 0), 4) AS z_score,
    coalesce(abs(z_score) > 3, false) AS unusual
FROM shares
"""


def org_unit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up intake through the org hierarchy, so each unit includes its descendants' cases."""
    units = read_table(spark, data_dir, "org_units")
    return hierarchy.org_unit_rollup(read_headers(spark, data_dir), units)


ORG_UNIT_ROLLUP_SQL = """
WITH RECURSIVE above AS (
    SELECT unit_id AS owner_id, unit_id, parent_unit_id FROM org_units
    UNION
    SELECT owner_id, u.unit_id, u.parent_unit_id
    FROM above JOIN org_units u ON u.unit_id = above.parent_unit_id
)
SELECT date_trunc('month', opened_on)::DATE AS month, above.unit_id, count(*) AS n_cases,
    count(*) FILTER (owner_id = above.unit_id) AS n_own, sum(amount)::DOUBLE AS total_amount
FROM case_headers h JOIN above ON h.unit_id = owner_id
WHERE opened_on IS NOT NULL GROUP BY 1, 2
"""


def export_year_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export intake by year, region and month as Windows-1250 delimited text for spreadsheets.

    `output_dir` must not exist. A single file is written, as there is one row per year and region.
    """
    pivot_df = materialise(
        intake.pivot_intake_by_month(read_headers(spark, data_dir, "region"))
    )
    export_df = pivot_df.coalesce(1).sortWithinPartitions("year", "region")
    write_delimited_text(export_df, output_dir or make_unique_path(spark, "year-table"))
    return pivot_df


_MONTH_COLUMNS = ", ".join(
    f"count(*) FILTER (month(opened_on) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

EXPORT_YEAR_TABLE_SQL = f"""
WITH {CASES_CTE}
SELECT year(opened_on) AS year, region, {_MONTH_COLUMNS}, count(*) AS n_cases
FROM opened GROUP BY 1, 2
"""
