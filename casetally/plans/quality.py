"""Jobs that build the case table and run data quality checks on the input."""

from pyspark.sql import DataFrame, SparkSession

from casetally.operators import hierarchy, quality
from casetally.plans.inputs import read_cases, read_headers
from casetally.plans.shared_sql import CASES_CTE, STEPS_CTE
from casetally.sources.schemas import CASE_COLUMNS
from casetally.sources.tables import read_table
from casetally.sources.versioned import VersionedTable
from casetally.sources.workspace import make_unique_path


def build_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per header row, enriched with its closing date, segment and region."""
    return read_cases(spark, data_dir, "segment", "region").select(*CASE_COLUMNS)


BUILD_CASES_SQL = f"""
WITH {CASES_CTE}
SELECT case_id, opened_on, closed_on, status, segment, region, amount FROM cases
"""


def audit_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality rule."""
    return quality.audit_cases(
        build_cases(spark, data_dir), headers=read_headers(spark, data_dir)
    )


AUDIT_CASES_SQL = f"""
WITH {CASES_CTE}
SELECT 'duplicate_id' AS rule, count(*) AS n_violations
FROM (SELECT case_id FROM cases GROUP BY case_id HAVING count(*) > 1)
UNION ALL SELECT 'missing_opened', count(*) FROM cases WHERE opened_on IS NULL
UNION ALL SELECT 'closed_before_opened', count(*) FROM cases WHERE days < 0
UNION ALL SELECT 'closed_without_date', count(*) FROM cases WHERE closed AND closed_on IS NULL
UNION ALL SELECT 'missing_amount', count(*) FROM cases WHERE amount IS NULL
UNION ALL SELECT 'missing_dimension', count(*) FROM cases WHERE segment IS NULL OR region IS NULL
"""


def case_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cases that violate the audit rules to a versioned table for remediation.

    Each run writes a full snapshot as a new version, so corrected cases no longer appear.
    """
    headers = read_headers(spark, data_dir)
    violations = quality.case_violations(build_cases(spark, data_dir), headers=headers)
    output_path = output_dir or make_unique_path(spark, "violations")
    return VersionedTable(spark, output_path, violations.schema).replace(violations)


CASE_VIOLATIONS_SQL = f"""
WITH {CASES_CTE}
SELECT case_id, opened_in AS month,
    concat_ws(',',
        CASE WHEN count(*) OVER (PARTITION BY case_id) > 1 THEN 'duplicate_id' END,
        CASE WHEN opened_on IS NULL THEN 'missing_opened' END,
        CASE WHEN days < 0 THEN 'closed_before_opened' END,
        CASE WHEN closed AND closed_on IS NULL THEN 'closed_without_date' END,
        CASE WHEN amount IS NULL THEN 'missing_amount' END,
        CASE WHEN segment IS NULL OR region IS NULL THEN 'missing_dimension' END) AS rules,
    CASE WHEN opened_on IS NULL THEN 'all' WHEN NOT closed OR days >= 0 THEN 'none'
        ELSE 'turnaround_and_backlog' END AS left_out_of
FROM cases QUALIFY rules <> ''
"""


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that are inconsistent across headers, steps, activity and dimensions."""
    table_names = (
        "case_headers",
        "case_steps",
        "case_activity",
        "accounts",
        "org_units",
    )
    return quality.reconcile_sources(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


RECONCILE_SOURCES_SQL = f"""
WITH {CASES_CTE}, {STEPS_CTE}
SELECT case_id, 'steps_without_header' AS finding FROM steps ANTI JOIN cases USING (case_id)
UNION SELECT case_id, 'activity_without_header' FROM case_activity ANTI JOIN cases USING (case_id)
UNION SELECT case_id, 'header_without_steps' FROM cases ANTI JOIN steps USING (case_id)
UNION SELECT case_id, 'unknown_account' FROM cases ANTI JOIN accounts USING (account_id)
    WHERE account_id IS NOT NULL
UNION SELECT case_id, 'unknown_unit' FROM cases ANTI JOIN org_units USING (unit_id)
    WHERE unit_id IS NOT NULL
UNION SELECT case_id, 'status_mismatch' FROM cases JOIN steps USING (case_id)
    WHERE next_ts IS NULL AND status IS DISTINCT FROM stage AND (closed OR is_final)
"""


def late_step_profile(
    spark: SparkSession, data_dir: str, late_after_hours: int = 24
) -> DataFrame:
    """Profile late, duplicate and out-of-order steps to show when a month is safe to report."""
    return quality.late_step_profile(
        read_table(spark, data_dir, "case_steps"), late_after_hours
    )


LATE_STEP_PROFILE_SQL = """
WITH arrivals AS (
    SELECT ts, count(*) AS n_rows, (epoch_us(received_at) - epoch_us(ts)) / 3600e6 AS delay,
        received_at > min(received_at) OVER (
            PARTITION BY case_id ORDER BY epoch_us(ts)
            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS overtaken
    FROM case_steps GROUP BY step_id, case_id, ts, received_at
)
SELECT date_trunc('month', ts)::DATE AS month, count(*) AS n_steps,
    sum(n_rows - 1)::BIGINT AS n_repeats, count(*) FILTER (delay > 24) AS n_late,
    count(*) FILTER (delay < 0) AS n_early, max(delay) AS max_delay_hours,
    count(*) FILTER (overtaken) AS n_overtaken
FROM arrivals GROUP BY 1
"""


def repeat_submissions(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Find duplicate submissions with different case IDs, which inflate intake counts."""
    return quality.repeat_submissions(read_headers(spark, data_dir), within_days)


REPEAT_SUBMISSIONS_SQL = r"""
WITH entries AS (
    SELECT case_id, account_id,
        trim(regexp_replace(lower(subject), '[ \t\r\n]+', ' ', 'g'), ' ') AS matter,
        min(opened_on) AS opened_on
    FROM case_headers WHERE account_id IS NOT NULL AND opened_on IS NOT NULL GROUP BY ALL
)
SELECT case_id, account_id, lag(case_id) OVER along AS earlier_case_id,
    opened_on - lag(opened_on) OVER along AS gap_days
FROM entries WHERE matter <> ''
WINDOW along AS (PARTITION BY account_id, matter ORDER BY opened_on, case_id)
QUALIFY gap_days <= 30
"""


def resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each case to its root case, so a chain is counted once from its original opening."""
    return hierarchy.resubmission_chains(read_headers(spark, data_dir))


RESUBMISSION_CHAINS_SQL = """
WITH RECURSIVE linked AS (
    SELECT case_id, min(opened_on) AS opened_on,
        min(prior_case_id) FILTER (
            prior_case_id <> case_id AND prior_case_id IN (SELECT case_id FROM case_headers)
        ) AS prior_id
    FROM case_headers GROUP BY case_id
),
families AS (
    SELECT case_id, case_id AS root_case_id, 0::BIGINT AS depth, opened_on AS root_opened_on
    FROM linked WHERE prior_id IS NULL
    UNION ALL
    SELECT linked.case_id, root_case_id, depth + 1, root_opened_on
    FROM families JOIN linked ON prior_id = families.case_id
)
SELECT case_id, root_case_id, depth,
    nullif(count(depth) OVER (PARTITION BY root_case_id), 0) AS family_size, root_opened_on
FROM linked LEFT JOIN families USING (case_id)
"""


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of closed cases for QA, stratified by month and region."""
    return quality.review_sample(read_headers(spark, data_dir, "region"), size, seed)
