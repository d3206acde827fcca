"""Jobs that analyse case routes through the process stages."""

from pyspark.sql import DataFrame, SparkSession

from casetally.operators import routes
from casetally.plans.shared_sql import STEPS_CTE
from casetally.sources.tables import read_table


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main-route conversion funnel from intake to approval for each monthly cohort."""
    return routes.stage_funnel(read_table(spark, data_dir, "case_steps"))


STAGE_FUNNEL_SQL = f"""
WITH RECURSIVE {STEPS_CTE},
funnel (position, stage) AS (
    VALUES (0, NULL), (1, 'intake'), (2, 'check'), (3, 'review'), (4, 'decision'), (5, 'approved')
),
reached AS (
    SELECT case_id, min(month) AS month, 0 AS position, 0::BIGINT AS step_no
    FROM steps GROUP BY case_id
    UNION ALL
    SELECT r.case_id, r.month, f.position, min(s.step_no)
    FROM reached r
    JOIN funnel f ON f.position = r.position + 1
    JOIN steps s ON s.case_id = r.case_id AND s.stage = f.stage AND s.step_no > r.step_no
    GROUP BY r.case_id, r.month, f.position
)
SELECT month, f.position::BIGINT AS position, stage,
    count(*) FILTER (r.position = f.position) AS n_cases,
    n_cases / nullif(count(*) FILTER (r.position = f.position - 1), 0) AS conversion
FROM funnel f JOIN reached r ON r.position <= f.position
WHERE f.position > 0 GROUP BY month, f.position, stage
"""


def monthly_rework(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returns to a previously visited stage and sum the time spent on that rework."""
    return routes.monthly_rework(read_table(spark, data_dir, "case_steps"))


MONTHLY_REWORK_SQL = f"""
WITH {STEPS_CTE},
marked AS (
    SELECT *,
        step_no > min(step_no) OVER (PARTITION BY case_id, stage) AND previous_stage <> stage
            AS is_return
    FROM steps
)
SELECT month, stage, count(*) AS n_steps, count(*) FILTER (is_return) AS n_returns,
    count(DISTINCT case_id) FILTER (is_return) AS n_cases_returned,
    coalesce(sum(micros) FILTER (is_return), 0) / 3600e6 AS return_hours
FROM marked GROUP BY month, stage
"""


def route_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean duration of each route variant."""
    return routes.route_variants(read_table(spark, data_dir, "case_steps"))


ROUTE_VARIANTS_SQL = f"""
WITH {STEPS_CTE},
marked AS (
    SELECT *, step_no = min(step_no) OVER (PARTITION BY case_id, stage) AS is_new FROM steps
),
travelled AS (
    SELECT min(month) AS month, string_agg(stage, '>' ORDER BY step_no) FILTER (is_new) AS route,
        NOT bool_and(is_new) AS looping, (epoch_us(max(ts)) - epoch_us(min(ts))) / 3600e6 AS hours
    FROM marked GROUP BY case_id
)
SELECT month, route, count(*) AS n_cases,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
    count(*) FILTER (looping) AS n_looping, avg(hours) AS avg_hours
FROM travelled GROUP BY month, route
"""
