"""Jobs that apply late-arriving corrections to the case register and published reports."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.functions.durations import wall_clock
from casetally.operators import changes
from casetally.operators.intake import cumulative_volume, monthly_volume
from casetally.operators.register import CaseRegister
from casetally.plans.inputs import read_headers
from casetally.plans.shared_sql import CORRECTED_CASES_CTE
from casetally.sources.files import Location
from casetally.sources.reports import read_report, write_report
from casetally.sources.tables import read_table
from casetally.sources.workspace import materialise, make_unique_path

MID_JANUARY = date(2025, 1, 16)


def merge_case_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[date] = (MID_JANUARY,),
) -> DataFrame:
    """Incrementally merge the change feed into the stored case table.

    Changes are batched by `received_at`, with a new batch starting on each date in `batch_starts`.
    Changes with an unknown operation are quarantined. To resume after an interruption, rerun the
    job with the same `output_dir`.
    """
    register = CaseRegister(spark, output_dir or make_unique_path(spark, "register"))
    register.start(read_headers(spark, data_dir))
    change_feed = read_table(spark, data_dir, "case_changes")
    for start, end in pairwise([None, *sorted(batch_starts), None]):
        batch = (
            change_feed.filter(col("received_at") >= wall_clock(start))
            if start
            else change_feed
        )
        register.merge(
            batch.filter(col("received_at") < wall_clock(end)) if end else batch
        )
    return register.cases()


MERGE_CASE_CHANGES_SQL = f"WITH {CORRECTED_CASES_CTE} SELECT * FROM corrected"


def restate(report: DataFrame, path: str) -> DataFrame:
    """Update the stored report to match `report`, rewriting only months whose metrics changed.

    Both reports must have one row per month. Returns the diff between them.
    """
    metric_cols = [name for name in report.columns if name != "month"]
    stored = read_report(report.sparkSession, path, report.schema)
    diff = materialise(changes.compare_reports(stored, report, metric_cols))
    upserts = diff.filter(col("action").isin("added", "changed")).select(
        "month", "after.*"
    )
    write_report(upserts, path, withdraw=diff.filter(col("action") == "removed"))
    return diff


def restate_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the intake report, then republish only the months affected by corrections.

    This includes later months whose year-to-date count changed and months that are now empty. If
    `output_dir` already contains the report, that version is restated.
    """
    path = output_dir or make_unique_path(spark, "restated")
    headers = read_headers(spark, data_dir)
    if not Location(spark, path).children():
        write_report(cumulative_volume(headers), path)

    corrected = changes.apply_corrections(
        headers, read_table(spark, data_dir, "case_changes")
    )
    report = cumulative_volume(corrected)
    actions = restate(report, path).select(
        "month", "action", col("before.n_cases").alias("n_cases_before")
    )
    return actions.join(read_report(spark, path, report.schema), "month", "left")


RESTATE_REPORTS_SQL = f"""
WITH {CORRECTED_CASES_CTE},
dated AS (
    SELECT 'old' AS edition, date_trunc('month', opened_on) AS opened_in, amount FROM case_headers
    UNION ALL SELECT 'new', date_trunc('month', opened_on), amount FROM corrected
),
months AS (
    SELECT edition,
        unnest(generate_series(min(opened_in), max(opened_in), INTERVAL 1 MONTH))::DATE AS month
    FROM dated GROUP BY edition
),
reports AS (
    SELECT edition, month, count(*) FILTER (opened_in = month) AS n_cases,
        (sum(amount) FILTER (opened_in = month))::DOUBLE AS total_amount,
        count(*) FILTER (year(opened_in) = year(month)) AS ytd_cases
    FROM months JOIN dated USING (edition) WHERE opened_in <= month GROUP BY edition, month
)
SELECT month,
    CASE WHEN o.edition IS NULL THEN 'added' WHEN n.edition IS NULL THEN 'removed'
        WHEN o.n_cases = n.n_cases AND o.ytd_cases = n.ytd_cases
            AND o.total_amount IS NOT DISTINCT FROM n.total_amount THEN 'unchanged'
        ELSE 'changed' END AS action,
    o.n_cases AS n_cases_before, n.n_cases, n.total_amount, n.ytd_cases
FROM (SELECT * FROM reports WHERE edition = 'old') o
FULL JOIN (SELECT * FROM reports WHERE edition = 'new') n USING (month)
"""


def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each case so that past reports can be reproduced."""
    change_feed = read_table(spark, data_dir, "case_changes")
    return changes.case_history(read_headers(spark, data_dir), change_feed)


CASE_HISTORY_SQL = """
WITH valid AS (SELECT DISTINCT * FROM case_changes WHERE op IN ('upsert', 'delete'))
SELECT case_id, NULL::TIMESTAMP AS valid_from,
    (SELECT min(changed_at) FROM valid WHERE valid.case_id = h.case_id) AS valid_to,
    opened_on, status, amount, account_id, unit_id
FROM case_headers h
UNION ALL
SELECT case_id, changed_at,
    lead(changed_at) OVER (PARTITION BY case_id ORDER BY changed_at, change_id) AS ended_at,
    opened_on, status, amount, account_id, unit_id
FROM valid QUALIFY op = 'upsert' AND changed_at IS DISTINCT FROM ended_at
"""


def volume_as_of(
    spark: SparkSession,
    data_dir: str,
    day: date = MID_JANUARY,
    known_on: date | None = None,
) -> DataFrame:
    """Compute monthly volume from a point-in-time snapshot of the register at the start of `day`.

    Includes all changes effective by then, even late-arriving ones. To reproduce what a report
    showed at the time, set `known_on` to exclude changes received after the start of that date.
    """
    change_feed = read_table(spark, data_dir, "case_changes")
    if known_on:
        change_feed = change_feed.filter(col("received_at") <= wall_clock(known_on))
    history = changes.case_history(read_headers(spark, data_dir), change_feed)
    return monthly_volume(changes.cases_as_of(history, day))


VOLUME_AS_OF_SQL = f"""
WITH made AS (SELECT * FROM case_changes WHERE changed_at <= DATE '{MID_JANUARY}')
SELECT date_trunc('month', opened_on)::DATE AS month, count(*) AS n_cases,
    sum(amount)::DOUBLE AS total_amount
FROM (WITH case_changes AS (SELECT * FROM made), {CORRECTED_CASES_CTE} SELECT * FROM corrected)
WHERE opened_on IS NOT NULL GROUP BY 1
"""


def correction_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down corrections to monthly intake into added, deleted, redated and merged cases."""
    change_feed = read_table(spark, data_dir, "case_changes")
    return changes.correction_bridge(read_headers(spark, data_dir), change_feed)


CORRECTION_BRIDGE_SQL = f"""
WITH {CORRECTED_CASES_CTE},
tagged AS (
    SELECT case_id, opened_on, true AS is_old FROM case_headers
    UNION ALL SELECT case_id, opened_on, false FROM corrected
),
compared AS (
    SELECT date_trunc('month', opened_on)::DATE AS month,
        count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new,
        case_id IN (SELECT case_id FROM case_headers) AS existed,
        case_id IN (SELECT case_id FROM corrected) AS remains
    FROM tagged WHERE opened_on IS NOT NULL GROUP BY case_id, month
)
SELECT month, sum(n_old)::BIGINT AS n_before,
    count(*) FILTER (NOT existed) AS n_added, count(*) FILTER (existed AND n_old = 0) AS n_moved_in,
    sum(if(remains, 0, n_old))::BIGINT AS n_deleted,
    sum(if(remains AND n_new = 0, n_old, 0))::BIGINT AS n_moved_out,
    sum(if(n_old > 0 AND n_new > 0, n_old - n_new, 0))::BIGINT AS n_merged,
    sum(n_new)::BIGINT AS n_after
FROM compared GROUP BY month
"""
