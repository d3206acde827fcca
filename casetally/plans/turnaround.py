"""Jobs that report on turnaround times and outcomes of closed cases."""

from pyspark.sql import DataFrame, SparkSession

from casetally.operators import turnaround
from casetally.plans.inputs import read_cases
from casetally.plans.shared_sql import CASES_CTE
from casetally.process import TARGET_DAYS
from casetally.sources.tables import read_table


def monthly_turnaround(
    spark: SparkSession, data_dir: str, target_days: int = TARGET_DAYS
) -> DataFrame:
    """Summarise days from opening to closing, and count cases within target, by closing month."""
    return turnaround.monthly_turnaround(read_cases(spark, data_dir), target_days)


MONTHLY_TURNAROUND_SQL = f"""
WITH {CASES_CTE}
SELECT closed_in AS month, count(*) AS n_closed, avg(days) AS avg_days,
    round(quantile_cont(days, 0.5), 1) AS p50_days, round(quantile_cont(days, 0.9), 1) AS p90_days,
    count(*) FILTER (days <= 30) AS n_within_target
FROM closures GROUP BY closed_in
"""


def working_day_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute working-day turnaround by closing month and region, excluding regional holidays."""
    holidays = read_table(spark, data_dir, "holidays")
    return turnaround.working_day_turnaround(
        read_cases(spark, data_dir, "region"), holidays
    )


WORKING_DAY_TURNAROUND_SQL = f"""
WITH {CASES_CTE},
measured AS (
    SELECT closed_in, region, len([
        day FOR day IN generate_series(opened_on + 1, closed_on, INTERVAL 1 DAY)
        IF isodow(day) <= 5 AND NOT list_contains(coalesce(days_off, []), day::DATE)
    ]) AS working_days
    FROM closures
    LEFT JOIN (SELECT region, list(holiday_on) AS days_off FROM holidays GROUP BY ALL)
        USING (region)
)
SELECT closed_in AS month, region, count(*) AS n_closed, avg(working_days) AS avg_working_days,
    max(working_days) AS max_working_days
FROM measured GROUP BY ALL
"""


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly outcome counts and approval rates by case value quartile."""
    return turnaround.outcome_rates(read_cases(spark, data_dir))


OUTCOME_RATES_SQL = f"""
WITH {CASES_CTE},
banded AS (
    SELECT *, quantile_disc(amount, [0.25, 0.5, 0.75]) OVER () AS cuts FROM closures
)
SELECT closed_in AS month,
    (1 + (amount > cuts[1])::INT + (amount > cuts[2])::INT + (amount > cuts[3])::INT)::BIGINT
        AS size_band,
    count(*) FILTER (status = 'approved') AS n_approved,
    count(*) FILTER (status = 'declined') AS n_declined,
    count(*) FILTER (status = 'withdrawn') AS n_withdrawn,
    n_approved / nullif(n_approved + n_declined, 0) AS approval_rate
FROM banded GROUP BY 1, 2
"""


def unit_ranking(
    spark: SparkSession, data_dir: str, target_days: int = TARGET_DAYS
) -> DataFrame:
    """Rank units each month by their share of cases closed within target."""
    return turnaround.unit_ranking(read_cases(spark, data_dir), target_days)


UNIT_RANKING_SQL = f"""
WITH {CASES_CTE},
figures AS (
    SELECT month, unit_id, count(*) AS n_closed, quantile_cont(days, 0.5) AS p50_days,
        count(*) FILTER (days <= 30) / count(*) AS share_within_target
    FROM (SELECT DISTINCT closed_in AS month, unit_id FROM closures)
    JOIN closures USING (unit_id)
    WHERE closed_in BETWEEN month - INTERVAL 2 MONTH AND month
    GROUP BY month, unit_id
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY share_within_target DESC) AS unit_rank
FROM figures
"""


def turnaround_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in mean turnaround into segment mix and speed effects."""
    return turnaround.turnaround_change_split(read_cases(spark, data_dir, "segment"))


TURNAROUND_CHANGE_SPLIT_SQL = f"""
WITH {CASES_CTE},
totals AS (SELECT closed_in AS month, count(*) AS n FROM closures GROUP BY ALL),
figures AS (
    SELECT now.month, segment,
        count(*) FILTER (closed_in = now.month) / now.n AS w1,
        count(*) FILTER (closed_in < now.month) / prior.n AS w0,
        coalesce(avg(days) FILTER (closed_in = now.month), avg(days)) AS m1,
        coalesce(avg(days) FILTER (closed_in < now.month), avg(days)) AS m0
    FROM totals now
    JOIN totals prior ON prior.month = now.month - INTERVAL 1 MONTH
    JOIN closures ON closed_in BETWEEN prior.month AND now.month
    GROUP BY now.month, now.n, prior.n, segment
)
SELECT month, segment, (w1 - w0) * (m0 + m1) / 2 AS mix_effect,
    (m1 - m0) * (w0 + w1) / 2 AS speed_effect
FROM figures
"""
