"""Resumable backfill of the monthly step report over the full history."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casetally.functions.dates import month_of
from casetally.operators.stages import first_step_counts, monthly_step_counts
from casetally.plans.shared_sql import STEPS_CTE
from casetally.sources.files import Location
from casetally.sources.reports import read_report, write_report
from casetally.sources.tables import read_table
from casetally.sources.workspace import materialise, make_unique_path

REPORT_SCHEMA = "month DATE, stage STRING, n_steps BIGINT, n_cases BIGINT, n_first BIGINT, attempt BIGINT"
MONTHS_PER_WRITE = 6


class StepBackfill:
    """Backfills the step report and checkpoints completed months in a persistent journal.

    A month is checkpointed only after its files are written. Any other data in the report
    directory is uncommitted output from an interrupted attempt, which readers ignore and the
    next attempt overwrites.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.report_path = f"{folder}/report"
        self._journal = f"{folder}/journal"

    def run(
        self,
        steps_df: DataFrame,
        before: date | None = None,
        months_per_write: int = MONTHS_PER_WRITE,
    ) -> list[date]:
        """Backfill unfinished months, optionally only those earlier than `before`, and return them.

        An interruption loses at most one batch of `months_per_write` months. The full log is
        grouped by case once to find the first steps; each batch then reads only its own months.
        """
        last_attempt, finished = self._progress()
        month_rows = steps_df.select(month_of("ts")).distinct().collect()
        unfinished = sorted({month for (month,) in month_rows} - finished)
        if not unfinished:
            return []

        attempt = last_attempt + 1
        self._record(attempt, finished)
        pending = [month for month in unfinished if before is None or month < before]
        first_counts_df = materialise(first_step_counts(steps_df))
        for start in range(0, len(pending), months_per_write):
            batch_months = pending[start : start + months_per_write]
            self.write(steps_df, first_counts_df, batch_months, attempt)
            finished.update(batch_months)
            self._record(attempt, finished)
        return pending

    def report(self) -> DataFrame:
        """Return report rows for completed months, each with the `attempt` that wrote it."""
        _, finished = self._progress()
        report_df = read_report(self._spark, self.report_path, REPORT_SCHEMA)
        return report_df.filter(col("month").isin(sorted(finished)))

    def write(
        self,
        steps_df: DataFrame,
        first_counts_df: DataFrame,
        months: Sequence[date],
        attempt: int,
    ) -> None:
        """Write the report for the given months. They are not complete until checkpointed."""
        counts_df = monthly_step_counts(
            steps_df, first_counts_df, min(months), max(months)
        )
        batch_df = counts_df.filter(col("month").isin(*months))
        write_report(
            batch_df.withColumn("attempt", lit(attempt).cast("long")), self.report_path
        )

    def _progress(self) -> tuple[int, set[date]]:
        """Return the attempt number and completed months from the latest checkpoint."""
        entries = Location(self._spark, self._journal).children()
        if not entries:
            return 0, set()
        checkpoint = json.loads(
            Location(self._spark, f"{self._journal}/{entries[-1]}").read_text()
        )
        return checkpoint["attempt"], set(
            map(date.fromisoformat, checkpoint["finished"])
        )

    def _record(self, attempt: int, finished: set[date]) -> None:
        entry = Location(
            self._spark, f"{self._journal}/{attempt:06d}-{len(finished):06d}.json"
        )
        entry.create_text(
            json.dumps({"attempt": attempt, "finished": sorted(map(str, finished))})
        )


def backfill_step_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date | None = None,
    months_per_write: int = MONTHS_PER_WRITE,
) -> DataFrame:
    """Write step, case and first-step counts per month and stage, skipping completed months."""
    backfill = StepBackfill(spark, output_dir or make_unique_path(spark, "step-report"))
    backfill.run(read_table(spark, data_dir, "case_steps"), before, months_per_write)
    return backfill.report()


BACKFILL_STEP_REPORT_SQL = f"""
WITH {STEPS_CTE}
SELECT month, stage, count(*) AS n_steps, count(DISTINCT case_id) AS n_cases,
    count(*) FILTER (step_no = 1) AS n_first, 1::BIGINT AS attempt
FROM steps GROUP BY month, stage
"""
