"""Jobs that report on workload by handler and org unit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally.operators import staffing
from casetally.plans.defaults import REPORT_DAY, REPORT_MONTH
from casetally.plans.inputs import read_cases
from casetally.plans.shared_sql import CASES_CTE, STEPS_CTE
from casetally.sources.tables import read_table

_UNIT_LOOKUP_SQL = """(
    SELECT arg_max(unit_id, (valid_from, posting_id)) FROM handler_postings p
    WHERE p.handler_id = work.handler_id AND valid_from <= work.day
        AND work.day < coalesce(valid_to, 'infinity')
)"""


def unit_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case handovers between units."""
    postings = read_table(spark, data_dir, "handler_postings")
    return staffing.unit_handovers(read_table(spark, data_dir, "case_steps"), postings)


UNIT_HANDOVERS_SQL = f"""
WITH placed AS (
    SELECT *, {_UNIT_LOOKUP_SQL} AS to_unit_id
    FROM (SELECT DISTINCT *, ts::DATE AS day FROM case_steps) work
),
passed AS (
    SELECT *, lag(to_unit_id) OVER (PARTITION BY case_id ORDER BY ts, step_id) AS from_unit_id
    FROM placed WHERE to_unit_id IS NOT NULL
)
SELECT date_trunc('month', ts)::DATE AS month, from_unit_id, to_unit_id, count(*) AS n_handovers,
    count(DISTINCT case_id) AS n_cases
FROM passed WHERE from_unit_id <> to_unit_id GROUP BY ALL
"""


def unit_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged work by unit and month."""
    postings = read_table(spark, data_dir, "handler_postings")
    return staffing.unit_effort(read_table(spark, data_dir, "case_activity"), postings)


UNIT_EFFORT_SQL = f"""
WITH placed AS (
    SELECT *, {_UNIT_LOOKUP_SQL} AS unit_id
    FROM (SELECT DISTINCT *, activity_on AS day FROM case_activity) work WHERE day IS NOT NULL
)
SELECT date_trunc('month', day)::DATE AS month, unit_id, count(*) AS n_entries,
    count(DISTINCT case_id) AS n_cases, count(DISTINCT handler_id) AS n_handlers,
    sum(work_minutes)::BIGINT AS total_minutes
FROM placed GROUP BY ALL
"""


def unit_productivity(
    spark: SparkSession, data_dir: str, report_month: date = REPORT_MONTH
) -> DataFrame:
    """Compute each unit's mean monthly headcount and cases closed per staff member."""
    postings = read_table(spark, data_dir, "handler_postings")
    return staffing.unit_productivity(
        read_cases(spark, data_dir), postings, report_month
    )


UNIT_PRODUCTIVITY_SQL = f"""
WITH {CASES_CTE},
handler_days AS (
    SELECT handler_id,
        unnest(generate_series(min(valid_from), DATE '{REPORT_DAY}', INTERVAL 1 DAY))::DATE AS day
    FROM handler_postings GROUP BY handler_id
),
facts AS (
    SELECT date_trunc('month', day)::DATE AS month, {_UNIT_LOOKUP_SQL} AS unit_id, true AS on_duty
    FROM handler_days work
    UNION ALL SELECT closed_in, unit_id, false FROM closures WHERE closed_on <= DATE '{REPORT_DAY}'
)
SELECT month, unit_id, count(*) FILTER (on_duty) / day(last_day(month)) AS avg_staff,
    count(*) FILTER (NOT on_duty) AS n_closed, n_closed / nullif(avg_staff, 0) AS closed_per_head
FROM facts WHERE unit_id IS NOT NULL GROUP BY month, unit_id
"""


def four_eyes_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each handler decided a case that they had reviewed themselves."""
    return staffing.four_eyes_check(read_table(spark, data_dir, "case_steps"))


FOUR_EYES_CHECK_SQL = f"""
WITH {STEPS_CTE},
decisions AS (
    SELECT month, handler_id,
        count(*) FILTER (stage = 'review') OVER (own ORDER BY step_no) > 0 AS self_prepared
    FROM steps WHERE handler_id IS NOT NULL
    WINDOW own AS (PARTITION BY case_id, handler_id)
    QUALIFY step_no = max(step_no) FILTER (stage = 'decision') OVER own
)
SELECT month, handler_id, count(*) AS n_decided, count(*) FILTER (self_prepared) AS n_self_prepared
FROM decisions GROUP BY month, handler_id
"""
