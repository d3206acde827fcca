"""Jobs that report on stage durations and queue sizes."""

from pyspark.sql import DataFrame, SparkSession

from casetally.operators import stages
from casetally.plans.shared_sql import STEPS_CTE, build_months_cte
from casetally.process import TARGET_DAYS
from casetally.sources.reports import publish
from casetally.sources.tables import read_table
from casetally.sources.workspace import make_unique_path


def monthly_stage_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stage report: monthly stage transition counts and durations.

    A rerun overwrites only the months in its output. `total_micros` is an exact decimal.
    """
    report = stages.monthly_stage_times(read_table(spark, data_dir, "case_steps"))
    return publish(report, output_dir or make_unique_path(spark, "stage-times"))


MONTHLY_STAGE_TIMES_SQL = f"""
WITH {STEPS_CTE}
SELECT month, stage, next_stage, count(*) AS n_moves, sum(micros)::DECIMAL(38,0) AS total_micros
FROM steps WHERE next_ts IS NOT NULL GROUP BY ALL
"""


def integer_stage_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stage report and return it with BIGINT totals for tools without decimal support.

    Reading the result fails if a total overflows. The published report is always exact.
    """
    return stages.with_integer_micros(monthly_stage_times(spark, data_dir, output_dir))


INTEGER_STAGE_TIMES_SQL = f"""
SELECT * REPLACE (total_micros::BIGINT AS total_micros) FROM ({MONTHLY_STAGE_TIMES_SQL})
"""


def stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's median and 90th percentile dwell time and its share of total time."""
    return stages.stage_bottlenecks(read_table(spark, data_dir, "case_steps"))


STAGE_BOTTLENECKS_SQL = f"""
WITH {STEPS_CTE}
SELECT month, stage, count(*) AS n_stays, quantile_cont(hours, 0.5) AS p50_hours,
    quantile_cont(hours, 0.9) AS p90_hours,
    sum(micros) / nullif(sum(sum(micros)) OVER (PARTITION BY month), 0) AS time_share
FROM steps WHERE next_ts IS NOT NULL AND NOT is_final GROUP BY month, stage
"""


def stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute work in progress per stage: month-end, daily mean and peak queue size."""
    return stages.stage_load(read_table(spark, data_dir, "case_steps"))


STAGE_LOAD_SQL = f"""
WITH {STEPS_CTE}, {build_months_cte("month", "month", "steps")},
days AS (
    SELECT month, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS day
    FROM months
),
spells AS (
    SELECT stage, ts::DATE AS entered_on, coalesce(next_ts::DATE, 'infinity') AS left_on,
        count(*) AS n
    FROM steps WHERE NOT is_final GROUP BY ALL
),
loads AS (
    SELECT month, day, slots.stage, coalesce(sum(n), 0)::BIGINT AS cases
    FROM (SELECT *, unnest((SELECT list(DISTINCT stage) FROM spells)) AS stage FROM days) slots
    LEFT JOIN spells ON slots.stage = spells.stage AND entered_on <= day AND day < left_on
    GROUP BY ALL
)
SELECT month, stage, arg_max(cases, day) AS n_month_end, avg(cases) AS avg_load,
    max(cases) AS peak_load, first(day ORDER BY cases DESC, day) AS peak_on
FROM loads GROUP BY month, stage
"""


def stage_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by their stage at the previous month end and at the current month end."""
    return stages.stage_roll_forward(read_table(spark, data_dir, "case_steps"))


STAGE_ROLL_FORWARD_SQL = f"""
WITH {STEPS_CTE}, {build_months_cte("month", "month", "steps")},
standing AS (
    SELECT m.month, arg_max(stage, step_no) FILTER (s.month < m.month) AS from_stage,
        arg_max(stage, step_no) AS to_stage, max(s.month) < m.month AS idle
    FROM months m JOIN steps s ON s.month <= m.month GROUP BY m.month, case_id
)
SELECT month, from_stage, to_stage, count(*) AS n_cases, count(*) FILTER (idle) AS n_idle
FROM standing WHERE NOT idle OR from_stage NOT IN ('approved', 'declined', 'withdrawn')
GROUP BY month, from_stage, to_stage
"""


def stage_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stage transitions that the process rules disallow or that exceeded their time limit."""
    steps, rules = (
        read_table(spark, data_dir, name) for name in ("case_steps", "stage_rules")
    )
    return stages.stage_rule_breaches(steps, rules)


STAGE_RULE_BREACHES_SQL = f"""
WITH {STEPS_CTE}
SELECT step_id, case_id, month, stage, next_stage, hours, 'not_allowed' AS breach
FROM steps ANTI JOIN stage_rules USING (stage, next_stage) WHERE next_ts IS NOT NULL
UNION ALL
SELECT step_id, case_id, month, stage, next_stage, hours, 'too_slow'
FROM steps JOIN stage_rules USING (stage, next_stage) WHERE hours > max_hours
"""


def net_turnaround(
    spark: SparkSession, data_dir: str, target_days: int = TARGET_DAYS
) -> DataFrame:
    """Compute turnaround excluding time spent waiting for the requester."""
    return stages.net_turnaround(read_table(spark, data_dir, "case_steps"), target_days)


NET_TURNAROUND_SQL = f"""
WITH {STEPS_CTE},
finished AS (
    SELECT max(month) AS month, epoch_us(max(ts)) - epoch_us(min(ts)) AS gross,
        gross - coalesce(sum(micros) FILTER (stage = 'waiting'), 0) AS net
    FROM steps
    JOIN (SELECT case_id, min(step_no) AS last_no FROM steps WHERE is_final GROUP BY ALL)
        USING (case_id)
    WHERE step_no <= last_no GROUP BY case_id
)
SELECT month, count(*) AS n_cases, avg(gross) / 3600e6 AS avg_gross_hours,
    avg(net) / 3600e6 AS avg_net_hours, count(*) FILTER (gross / 3600e6 <= 720) AS n_gross_within,
    count(*) FILTER (net / 3600e6 <= 720) AS n_net_within
FROM finished GROUP BY month
"""
