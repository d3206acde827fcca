"""Streaming jobs over case headers, activity and corrections.

Any historical case can change at any time, so a watermark cannot bound the state. State is
instead persisted in tables, aggregated to a few rows per case. Each batch recomputes and writes
only the affected cases, then applies the resulting delta to the report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    greatest,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from casetally.functions.columns import is_one_of
from casetally.operators.backlog import FLOWS, backlog_from_flows, monthly_flows
from casetally.operators.cases import Dimension, get_opened_cases, with_dimensions
from casetally.operators.intake import (
    monthly_counts,
    monthly_status_mix,
    with_month_share,
)
from casetally.operators.register import INITIAL_VERSION, CaseRegister
from casetally.parallel import run_concurrently
from casetally.process import CLOSED_STATUSES
from casetally.sources.case_table import CaseTable, touched_cases
from casetally.sources.versioned import VersionedTable
from casetally.sources.workspace import cached
from casetally.streaming.job import FileSource, StreamJob, update_totals


class RegionalVolume(StreamJob):
    """Monthly intake by region and segment. Late-arriving cases count in their opening month."""

    _KEYS = ("month", "region", "segment")
    _MONEY = "DECIMAL(38,2)"

    def __init__(
        self, spark: SparkSession, folder: str, dimensions: Sequence[Dimension]
    ):
        super().__init__(spark, folder)
        self._dimensions = dimensions
        self._report = VersionedTable(
            spark,
            f"{folder}/report",
            "month DATE, region STRING, segment STRING, n_cases BIGINT, "
            f"total_amount {self._MONEY}",
        )

    def feed(self, source: FileSource) -> DataFrame:
        join_keys = [key for _, key in self._dimensions]
        return get_opened_cases(source.table("case_headers")).select(
            "month", "amount", *join_keys
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        additions = with_dimensions(batch, self._dimensions).select(
            *self._KEYS,
            lit(1).alias("n_cases"),
            col("amount").cast(self._MONEY).alias("total_amount"),
        )
        totals = update_totals(self._report.read(version - 1), self._KEYS, additions)
        self._report.commit(version, totals)

    def result(self) -> DataFrame:
        return self._report.read().withColumn(
            "total_amount", col("total_amount").cast("double")
        )


class LiveBacklog(StreamJob):
    """Monthly backlog from header and activity streams. Later activity updates the close month."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        closed_statuses: Sequence[str] = CLOSED_STATUSES,
    ):
        super().__init__(spark, folder)
        self._closed_statuses = closed_statuses
        self._cases = CaseTable(
            spark,
            f"{folder}/cases",
            "case_id BIGINT, opened_on DATE, closed BOOLEAN, n_rows BIGINT, worked_on DATE",
        )
        self._report = VersionedTable(
            spark,
            f"{folder}/report",
            "month DATE, n_opened BIGINT, n_closed BIGINT, n_backlog BIGINT",
        )

    def feed(self, source: FileSource) -> DataFrame:
        headers = source.table("case_headers").filter(col("opened_on").isNotNull())
        activity = source.table("case_activity").filter(col("activity_on").isNotNull())
        is_closed = is_one_of("status", self._closed_statuses).alias("closed")
        return headers.select(
            "case_id", "opened_on", is_closed, lit(1).alias("n_rows")
        ).unionByName(
            activity.select("case_id", col("activity_on").alias("worked_on")),
            allowMissingColumns=True,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        with (
            touched_cases(batch) as cases,
            cached(self._cases.read(version - 1, cases)) as previous_state,
            cached(self._merge(previous_state.unionByName(batch))) as updated_state,
        ):
            report = self._report.read(version - 1)
            flows = update_totals(
                report,
                ["month"],
                self._flows(updated_state),
                self._flows(previous_state),
            )
            backlog = backlog_from_flows(flows.filter(greatest(*FLOWS) > 0))
            run_concurrently(
                batch.sparkSession,
                lambda: self._cases.commit(version, updated_state, cases),
                lambda: self._report.commit(version, backlog),
            )

    def result(self) -> DataFrame:
        return self._report.read()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        """Aggregate by case, opening date and closed flag, with the case's latest activity date."""
        case_window = Window.partitionBy("case_id")
        # Keep an activity-only row only until the case's header arrives.
        should_keep = col("n_rows").isNotNull() | (
            count("n_rows").over(case_window) == 0
        )
        return (
            df.groupBy("case_id", "opened_on", "closed")
            .agg(F.sum("n_rows").alias("n_rows"), F.max("worked_on").alias("worked_on"))
            .withColumns(
                {
                    "worked_on": F.max("worked_on").over(case_window),
                    "needed": should_keep,
                }
            )
            .filter("needed")
            .drop("needed")
        )

    @staticmethod
    def _flows(cases: DataFrame) -> DataFrame:
        valid_cases = cases.filter(
            ~col("closed") | (col("worked_on") >= col("opened_on"))
        )
        cases_with_close_date = valid_cases.withColumn(
            "closed_on", when(col("closed"), col("worked_on"))
        )
        return monthly_flows(cases_with_close_date, weight=col("n_rows"))


class LiveStatusMix(StreamJob):
    """Monthly status mix maintained from a change feed, retracting superseded counts."""

    def __init__(self, spark: SparkSession, folder: str, headers: DataFrame):
        super().__init__(spark, folder)
        self._headers = headers
        self.register = CaseRegister(spark, f"{folder}/register")
        self._report = VersionedTable(
            spark,
            f"{folder}/report",
            "month DATE, status STRING, n_cases BIGINT, share DOUBLE",
        )

    def start(self, source: FileSource, every: str | None = None) -> StreamingQuery:
        self.register.start(self._headers)
        initial_report = monthly_status_mix(self.register.cases(INITIAL_VERSION))
        self._report.commit(INITIAL_VERSION, initial_report)
        return super().start(source, every)

    def feed(self, source: FileSource) -> DataFrame:
        return source.table("case_changes")

    def apply(self, batch: DataFrame, version: int) -> None:
        version += INITIAL_VERSION
        self.register.merge(batch, version)
        with touched_cases(batch) as cases:
            previous_counts, updated_counts = (
                monthly_counts(self.register.cases(register_version, cases), ["status"])
                for register_version in (version - 1, version)
            )
            report = self._report.read(version - 1)
            counts = update_totals(
                report, ["month", "status"], updated_counts, previous_counts
            )
            self._report.commit(
                version, with_month_share(counts.filter(col("n_cases") > 0))
            )

    def result(self) -> DataFrame:
        return self._report.read()


class FirstResponse(StreamJob):
    """First activity per case up to `within_days` after opening, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, within_days: int = 7):
        super().__init__(spark, folder)
        self._within_days = within_days
        self._days = CaseTable(
            spark,
            f"{folder}/case_days",
            "case_id BIGINT, day DATE, opened BOOLEAN, worked BOOLEAN",
        )
        self._responses = CaseTable(
            spark,
            f"{folder}/responses",
            "case_id BIGINT, opened_on DATE, responded_on DATE, response_days BIGINT",
        )

    def feed(self, source: FileSource) -> DataFrame:
        def read_case_days(
            table_name: str, date_column: str, is_opening: bool
        ) -> DataFrame:
            flags = lit(is_opening).alias("opened"), lit(not is_opening).alias("worked")
            return (
                source.table(table_name)
                .select("case_id", col(date_column).alias("day"), *flags)
                .dropna()
            )

        opening_days = read_case_days("case_headers", "opened_on", is_opening=True)
        return opening_days.unionByName(
            read_case_days("case_activity", "activity_on", is_opening=False)
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        with touched_cases(batch) as cases:
            merged_df = (
                self._days.read(version - 1, cases)
                .unionByName(batch)
                .groupBy("case_id", "day")
                .agg(
                    bool_or("opened").alias("opened"), bool_or("worked").alias("worked")
                )
            )
            with cached(merged_df) as case_days:
                run_concurrently(
                    batch.sparkSession,
                    lambda: self._days.commit(version, case_days, cases),
                    lambda: self._responses.commit(
                        version, self._first_responses(case_days), cases
                    ),
                )

    def result(self) -> DataFrame:
        return self._responses.read()

    def _first_responses(self, case_days: DataFrame) -> DataFrame:
        case_window = Window.partitionBy("case_id").orderBy(unix_date("day"))
        response_window = case_window.rangeBetween(0, self._within_days)
        return (
            case_days.withColumn(
                "responded_on",
                F.min(when(col("worked"), col("day"))).over(response_window),
            )
            .filter("opened")
            .select("case_id", col("day").alias("opened_on"), "responded_on")
            .withColumn(
                "response_days", datediff("responded_on", "opened_on").cast("long")
            )
        )
