"""Streaming jobs that consume the case steps feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    struct,
    when,
)

from casetally.functions.columns import is_final
from casetally.functions.dates import month_of
from casetally.functions.durations import (
    MICROS_PER_HOUR,
    micros_between,
    add_hours,
    wall_clock,
)
from casetally.operators.joins import lookup_join
from casetally.operators.stages import (
    MICROS_DECIMAL_TYPE,
    MOVE_KEY,
    monthly_stage_times,
)
from casetally.operators.steps import STEP_ORDER
from casetally.parallel import run_concurrently
from casetally.sources.case_table import CaseTable, touched_cases
from casetally.sources.reports import (
    read_months,
    read_parquet_or_empty,
    replace_batch,
    overwrite_partitions,
)
from casetally.sources.schemas import TABLES
from casetally.sources.versioned import VersionedTable
from casetally.sources.workspace import cached
from casetally.streaming.job import FileSource, StreamJob, update_totals
from casetally.streaming.landing import StepIngest

_EPOCH = date(1970, 1, 1)
_WATERMARK = "clock"


def _advance_watermark(
    watermark: str | None, batch_df: DataFrame, column: str
) -> str | None:
    """Return the later of the stored watermark and the batch's maximum `column`, as a string."""
    return batch_df.agg(
        greatest(F.max(column), wall_clock(watermark)).cast("string")
    ).first()[0]


class MonthClose(StreamJob):
    """Count steps per booked month. Steps received after month close are booked in a later month.

    The booked month depends only on the step itself, and steps are deduplicated against the stored
    log, so the result is independent of file arrival order and timing.
    """

    _KEYS = ("booked_month", "month", "stage")

    def __init__(self, spark: SparkSession, base_dir: str, grace_days: int = 5):
        super().__init__(spark, base_dir)
        self._grace_days = grace_days
        self._log = StepIngest(spark, base_dir)
        self._counts = VersionedTable(
            spark,
            f"{base_dir}/counts",
            "booked_month DATE, month DATE, stage STRING, n_steps BIGINT",
            col("booked_month"),
        )

    def feed(self, source: FileSource) -> DataFrame:
        return source.table("case_steps")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        open_month = month_of(col("received_at").cast("date") - self._grace_days)
        with cached(self._log.new_steps(batch_df, version)) as steps:
            booked_steps = steps.withColumn(
                "booked_month", greatest("month", open_month)
            )
            increments = booked_steps.select(*self._KEYS, lit(1).alias("n_steps"))
            months = self._counts.partitions_of(increments)
            totals = update_totals(
                self._counts.read(version - 1, months), self._KEYS, increments
            )
            self._counts.commit(version, totals, months)
            # Write the log last: writing to its directory invalidates DataFrames cached from it.
            self._log.store(steps, version)

    def result(self) -> DataFrame:
        return self._counts.read()


class LiveStageTimes(StreamJob):
    """Maintain stage transition durations, independent of file arrival order and timing.

    A step is quarantined only if it was received more than `max_delay_hours` after its `ts`. All
    other steps are appended to a stored log. Each batch recomputes transitions only for the time
    range it affects in each case, and applies the delta to the report. `total_micros` is an exact
    decimal.
    """

    def __init__(self, spark: SparkSession, base_dir: str, max_delay_hours: int = 168):
        super().__init__(spark, base_dir)
        self._max_delay_hours = max_delay_hours
        self._set_aside = f"{base_dir}/set_aside"
        self._log = CaseTable(
            spark,
            f"{base_dir}/steps",
            "case_id BIGINT, ts TIMESTAMP_NTZ, step_id BIGINT, stage STRING",
        )
        self._report = VersionedTable(
            spark,
            f"{base_dir}/report",
            "month DATE, stage STRING, next_stage STRING, n_moves BIGINT, "
            f"total_micros {MICROS_DECIMAL_TYPE}",
        )

    def feed(self, source: FileSource) -> DataFrame:
        return source.table("case_steps")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        is_late = col("received_at") > add_hours("ts", self._max_delay_hours)
        late_steps = batch_df.filter(is_late).withColumn("reason", lit("too_late"))
        steps = batch_df.filter(~is_late).select("case_id", *STEP_ORDER, "stage")
        run_concurrently(
            batch_df.sparkSession,
            lambda: replace_batch(late_steps, self._set_aside, version),
            lambda: self._log.commit(version, steps),
            lambda: self._relink(steps, version),
        )

    def result(self) -> DataFrame:
        return self._report.read()

    def set_aside(self) -> DataFrame:
        """Return the distinct quarantined steps with their rejection `reason`."""
        schema = f"{TABLES['case_steps']}, reason STRING"
        return read_parquet_or_empty(self.spark, self._set_aside, schema).distinct()

    def _relink(self, steps: DataFrame, version: int) -> None:
        with (
            touched_cases(steps) as cases,
            cached(self._around(steps, self._log.read(version - 1, cases))) as stored,
        ):
            after = monthly_stage_times(stored.union(steps))
            before = monthly_stage_times(stored)
            totals = update_totals(
                self._report.read(version - 1), MOVE_KEY, after, before
            )
            self._report.commit(version, totals.filter(col("n_moves") > 0))

    @staticmethod
    def _around(steps: DataFrame, stored: DataFrame) -> DataFrame:
        """Return stored steps in each case's `steps` time range, plus the nearest on each side."""
        bounds = steps.groupBy("case_id").agg(
            F.min("ts").alias("first"), F.max("ts").alias("last")
        )
        ts = col("ts")
        step = struct(*STEP_ORDER, "stage")
        is_earlier = (ts < col("first")).alias("is_earlier")
        in_range_step_id = when(ts.between(col("first"), col("last")), col("step_id"))
        return (
            lookup_join(stored, bounds, "case_id", "inner")
            .groupBy("case_id", is_earlier, in_range_step_id)
            .agg(F.max(step).alias("latest"), F.min(step).alias("earliest"))
            .withColumn("step", expr("if(is_earlier, latest, earliest)"))
            .select("case_id", "step.*")
        )


class StalledCases(StreamJob):
    """Alert on non-final steps with no successor within `limit_hours`, regardless of arrival order.

    Steps are grouped into tumbling windows of that length. Two steps in one window are always
    within the limit, so only the first and last step per case and window are kept. The watermark is
    the maximum `ts` seen. Each case's last step sets a timer, partitioned by due month, so that
    inactive cases can be found without a full scan.
    """

    _TIMERS = "case_id BIGINT, due_at TIMESTAMP_NTZ, month DATE, batch BIGINT"

    def __init__(self, spark: SparkSession, base_dir: str, limit_hours: int = 720):
        super().__init__(spark, base_dir)
        self._limit_hours = limit_hours
        self._timers = f"{base_dir}/timers"
        self._periods = CaseTable(
            spark,
            f"{base_dir}/periods",
            "case_id BIGINT, first_ts TIMESTAMP_NTZ, ts TIMESTAMP_NTZ, step_id BIGINT, "
            "stage STRING, due_at TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ",
        )
        self._alerts = CaseTable(
            spark,
            f"{base_dir}/alerts",
            "step_id BIGINT, case_id BIGINT, stage STRING, due_at TIMESTAMP_NTZ, "
            "resumed_at TIMESTAMP_NTZ",
        )

    def feed(self, source: FileSource) -> DataFrame:
        steps = source.table("case_steps")
        return steps.select(
            "case_id", col("ts").alias("first_ts"), *STEP_ORDER, "stage"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        previous_watermark = self._periods.versions.notes(version - 1).get(_WATERMARK)
        watermark = _advance_watermark(previous_watermark, batch_df, "ts")
        due_cases = self._fallen_due(previous_watermark, watermark, version)
        with touched_cases(batch_df.select("case_id").union(due_cases)) as cases:
            stored = self._periods.read(version - 1, cases).select(*batch_df.columns)
            with cached(self._fold(stored.union(batch_df))) as periods:
                is_stalled = coalesce("resumed_at", wall_clock(watermark)) > col(
                    "due_at"
                )
                alerts = periods.filter(is_stalled).drop("first_ts", "ts")
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: self._periods.commit(
                        version, periods, cases, {_WATERMARK: watermark}
                    ),
                    lambda: self._alerts.commit(version, alerts, cases),
                )
                # Write timers last: the write invalidates DataFrames cached from their directory.
                self._set_timers(
                    periods.filter(col("resumed_at").isNull() & ~is_stalled), version
                )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _set_timers(self, pending_steps: DataFrame, version: int) -> None:
        partition_cols = month_of("due_at").alias("month"), lit(version).alias("batch")
        timers = pending_steps.select("case_id", "due_at", *partition_cols)
        overwrite_partitions(timers, self._timers, ["month", "batch"])

    def _fallen_due(
        self, since: str | None, until: str | None, version: int
    ) -> DataFrame:
        """Return cases with a timer from an earlier batch that is due between two watermarks."""

        def is_in_range(month: str) -> bool:
            return since is not None and since[:7] <= month <= until

        timers = read_months(self.spark, self._timers, self._TIMERS, is_in_range)
        is_due = col("due_at").between(wall_clock(since), wall_clock(until))
        return timers.filter(is_due & (col("batch") < version)).select("case_id")

    def _fold(self, steps: DataFrame) -> DataFrame:
        """Aggregate by case and window: first `ts`, last step, and the next window's first `ts`."""
        epoch_micros = micros_between(wall_clock(_EPOCH), "ts")
        period = epoch_micros - pmod(
            epoch_micros, lit(self._limit_hours * MICROS_PER_HOUR)
        )
        periods = steps.groupBy("case_id", period.alias("period")).agg(
            F.min("first_ts").alias("first_ts"),
            F.max(struct(*STEP_ORDER, "stage")).alias("last"),
        )
        due_at = when(~is_final("last.stage"), add_hours("last.ts", self._limit_hours))
        resumed_at = lead("first_ts").over(
            Window.partitionBy("case_id").orderBy("period")
        )
        return periods.select(
            "case_id",
            "first_ts",
            "last.*",
            due_at.alias("due_at"),
            resumed_at.alias("resumed_at"),
        )
