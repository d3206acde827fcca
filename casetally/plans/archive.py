"""Archival job that limits the size of the live tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casetally.operators.archive import DATE_COLUMNS, CaseArchive
from casetally.sources.tables import read_table
from casetally.sources.workspace import make_unique_path

YEAR_STARTS = (date(2023, 1, 1), date(2024, 1, 1))


def archive_closed_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = YEAR_STARTS,
) -> DataFrame:
    """Move old closed cases, with their steps and activity, to an archive partitioned by month.

    The live tables are initialised from a copy of the input, which is not modified. Archival runs
    once per date in `cutoffs`. Returns the resulting row and case counts. To resume after an
    interruption or apply a later cutoff, rerun the job with the same `output_dir`.
    """
    archive = CaseArchive(spark, output_dir or make_unique_path(spark, "archive"))
    archive.start({name: read_table(spark, data_dir, name) for name in DATE_COLUMNS})
    for cutoff in cutoffs:
        archive.archive(cutoff)
    return archive.counts()


ARCHIVE_CLOSED_CASES_SQL = f"""
WITH dated AS (
    SELECT 'case_headers' AS table_name, case_id, opened_on AS day FROM case_headers
    UNION ALL SELECT 'case_steps', case_id, ts::DATE FROM case_steps
    UNION ALL SELECT 'case_activity', case_id, activity_on FROM case_activity
),
closed AS (
    SELECT case_id FROM case_headers GROUP BY case_id
    HAVING count(*) = count(*) FILTER (status IN ('approved', 'declined', 'withdrawn'))
),
due AS (
    SELECT case_id, date_trunc('month', max(day))::DATE AS archive_month
    FROM dated SEMI JOIN closed USING (case_id)
    GROUP BY case_id HAVING max(day) < DATE '{max(YEAR_STARTS)}'
)
SELECT table_name, archive_month, count(*) AS n_rows, count(DISTINCT case_id) AS n_cases
FROM dated LEFT JOIN due USING (case_id) GROUP BY ALL
"""
