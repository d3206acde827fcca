"""Archive old closed cases from the live tables atomically, with recovery from interrupted runs."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
)

from casetally.functions.columns import is_one_of
from casetally.functions.dates import month_of
from casetally.operators.joins import skew_join
from casetally.parallel import run_concurrently
from casetally.process import CLOSED_STATUSES
from casetally.sources.schemas import TABLES
from casetally.sources.versioned import VersionedTable, id_range_partition
from casetally.sources.workspace import cached

# Maps each table that holds case rows to its date column.
DATE_COLUMNS = {
    "case_headers": "opened_on",
    "case_steps": "ts",
    "case_activity": "activity_on",
}

_LIVE = "live"


def find_archivable_cases(
    tables: Mapping[str, DataFrame],
    cutoff: date,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Return closed cases whose latest date across tables is before `cutoff`, with its month.

    A case is closed if it has headers and all have a closed status. Undated cases are excluded.
    """

    def select_dates(name: str) -> DataFrame:
        is_closed = (
            is_one_of("status", closed_statuses)
            if name == "case_headers"
            else lit(None)
        )
        row_date = col(DATE_COLUMNS[name]).cast("date")
        return tables[name].select(
            "case_id", row_date.alias("day"), is_closed.alias("closed")
        )

    return (
        reduce(DataFrame.unionByName, map(select_dates, DATE_COLUMNS))
        .groupBy("case_id")
        .agg(F.max("day").alias("last_day"), bool_and("closed").alias("closed"))
        .filter(col("closed") & (col("last_day") < cutoff))
        .select("case_id", month_of("last_day").alias("archive_month"))
    )


class CaseArchive:
    """Header, step and activity tables, partitioned by id range if live and by month if archived.

    A run first records the cases to move in a write-ahead log, then moves them in each table.
    Readers see the latest version committed by all tables, so no case appears partially archived,
    and the next run completes an interrupted one. Only the affected partitions are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        live_partition = concat_ws("_", lit(_LIVE), id_range_partition("case_id"))
        partition_expr = coalesce(col("archive_month").cast("string"), live_partition)
        self._tables = {
            name: VersionedTable(
                spark,
                f"{path}/{name}",
                f"{TABLES[name]}, archive_month DATE",
                partition_expr,
            )
            for name in DATE_COLUMNS
        }
        self._moves = VersionedTable(
            spark, f"{path}/moves", "case_id BIGINT, archive_month DATE"
        )

    def start(self, tables: Mapping[str, DataFrame]) -> None:
        """Initialise the live tables from `tables`, unless already initialised."""
        self._in_each_table(
            lambda name: self._tables[name].commit(1, _as_live(tables[name]))
        )

    def archive(
        self, cutoff: date, closed_statuses: Sequence[str] = CLOSED_STATUSES
    ) -> None:
        """Archive all rows of the cases from `find_archivable_cases`; skip the commit if none."""
        self._finish_moves()
        live_tables = {name: self.live(name) for name in self._tables}
        with cached(
            find_archivable_cases(live_tables, cutoff, closed_statuses)
        ) as archivable:
            if not archivable.isEmpty():
                self._moves.commit(self._version() + 1, archivable)
        self._finish_moves()

    def live(self, name: str) -> DataFrame:
        """Return the rows of a table that are not archived."""
        return self._read(name, live=True).drop("archive_month")

    def archived(self, name: str) -> DataFrame:
        """Return the archived rows of a table, with their `archive_month`."""
        return self._read(name, live=False)

    def counts(self) -> DataFrame:
        """Count rows and distinct cases per table and archive month (null for live rows)."""
        version = self._version()
        snapshots = (
            table.read(version).select(
                lit(name).alias("table_name"), "archive_month", "case_id"
            )
            for name, table in self._tables.items()
        )
        return (
            reduce(DataFrame.unionByName, snapshots)
            .groupBy("table_name", "archive_month")
            .agg(count("*").alias("n_rows"), count_distinct("case_id").alias("n_cases"))
        )

    def retired_folders(self) -> list[str]:
        """List the folders of superseded versions, which a retention job may delete."""
        return [
            folder
            for table in self._tables.values()
            for folder in table.retired_folders()
        ]

    def _version(self) -> int:
        return min(table.latest_version() for table in self._tables.values())

    def _read(self, name: str, live: bool) -> DataFrame:
        table = self._tables[name]
        version = self._version()
        partitions = {
            part for part in table.partitions(version) if part.startswith(_LIVE) == live
        }
        return table.read(version, partitions)

    def _finish_moves(self) -> None:
        version = self._moves.latest_version()
        if version <= self._version():
            return
        moves = self._moves.read(version)
        partitions = self._tables["case_headers"].partitions_of(
            moves.unionByName(_as_live(moves))
        )
        target_months = moves.withColumnRenamed("archive_month", "target")

        def apply_moves(name: str) -> None:
            table = self._tables[name]
            if table.latest_version() < version:
                joined = skew_join(
                    table.read(version - 1, partitions), target_months, "case_id"
                )
                updated = joined.withColumn(
                    "archive_month", coalesce("archive_month", "target")
                )
                table.commit(version, updated.drop("target"), partitions)

        self._in_each_table(apply_moves)

    def _in_each_table(self, write_fn: Callable[[str], None]) -> None:
        run_concurrently(
            self._spark, *(partial(write_fn, name) for name in self._tables)
        )


def _as_live(df: DataFrame) -> DataFrame:
    return df.withColumn("archive_month", lit(None).cast("date"))
