"""Streaming jobs that ingest incoming files into landing tables.

Output is partitioned by batch number, so a replayed batch overwrites only its own files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from casetally.functions.columns import total_amount
from casetally.functions.dates import month_of
from casetally.functions.durations import wall_clock
from casetally.sources.extracts import CORRUPT_RECORD_COLUMN, SKIPPED_COLUMN, TextLayout
from casetally.sources.files import Location
from casetally.sources.reports import (
    read_months,
    read_parquet_or_empty,
    replace_batch,
    overwrite_partitions,
)
from casetally.sources.schemas import CASE_COLUMNS, CASES, TABLES
from casetally.sources.workspace import cached
from casetally.streaming.job import FileSource, StreamJob


class StepIngest(StreamJob):
    """Deduplicates steps into month partitions, however late a step or its duplicate arrives.

    A duplicate has the same month and `received_at` as its original, so each batch is compared
    only with stored steps in its months and time range. This avoids keeping every id in state.
    """

    _SCHEMA = f"{TABLES['case_steps']}, month DATE, batch BIGINT"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._path = f"{folder}/steps"

    def feed(self, source: FileSource) -> DataFrame:
        return source.table("case_steps")

    def apply(self, batch: DataFrame, version: int) -> None:
        self.store(self.new_steps(batch, version), version)

    def result(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self._path, self._SCHEMA).select(
            "step_id", "case_id", "ts", "stage", "handler_id", "received_at", "month"
        )

    def new_steps(self, batch: DataFrame, version: int) -> DataFrame:
        """Deduplicate steps within the batch and against earlier batches, and add `month`."""
        steps = batch.distinct().withColumn("month", month_of("ts"))
        if not Location(self.spark, self._path).children():
            return steps
        months, *received_at_bounds = batch.agg(
            collect_set(month_of("ts").cast("string")),
            F.min("received_at").cast("string"),
            F.max("received_at").cast("string"),
        ).first()
        stored_df = read_months(
            self.spark, self._path, self._SCHEMA, lambda month: month in months
        )
        in_time_range = col("received_at").between(*map(wall_clock, received_at_bounds))
        existing_steps = stored_df.filter((col("batch") < version) & in_time_range)
        return steps.join(existing_steps, "step_id", "left_anti")

    def store(self, steps: DataFrame, version: int) -> None:
        """Write the output of `new_steps`, overwriting any previous attempt at that batch."""
        output_df = steps.withColumn("batch", lit(version))
        overwrite_partitions(output_df, self._path, ["month", "batch"])


class ExtractLoader(StreamJob):
    """Loads each incoming text extract once and keeps a ledger of control totals per file."""

    _COUNTS = ("n_lines", "n_skipped", "n_bad", "n_loaded")

    def feed(self, source: FileSource) -> DataFrame:
        return TextLayout().parse(
            source.lines().select(_source_file_name().alias("file_name"), "value")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        is_malformed = col(CORRUPT_RECORD_COLUMN).isNotNull()
        is_valid = ~is_malformed & ~col(SKIPPED_COLUMN)
        with cached(batch) as lines:
            # Write the ledger last, so that any file it lists is already fully stored.
            tables = {
                "cases": lines.filter(is_valid).select(*CASE_COLUMNS, "file_name"),
                "quarantine": lines.filter(is_malformed).select(
                    "file_name", col(CORRUPT_RECORD_COLUMN).alias("line")
                ),
                "ledger": lines.groupBy("file_name").agg(
                    count("*").alias("n_lines"),
                    count_if(SKIPPED_COLUMN).alias("n_skipped"),
                    count_if(is_malformed).alias("n_bad"),
                    count_if(is_valid).alias("n_loaded"),
                    F.sum(when(is_valid, col("amount"))).alias("amount"),
                ),
            }
            for name, df in tables.items():
                replace_batch(df, f"{self.folder}/{name}", version)

    def result(self) -> DataFrame:
        """Return the ledger, summing the totals of multipart files across batches."""
        counts_ddl = ", ".join(f"{name} BIGINT" for name in self._COUNTS)
        schema = f"file_name STRING, {counts_ddl}, amount DECIMAL(28,2)"
        entries_by_file = read_parquet_or_empty(
            self.spark, f"{self.folder}/ledger", schema
        ).groupBy("file_name")
        return entries_by_file.agg(
            *[F.sum(name).alias(name) for name in self._COUNTS], total_amount()
        )

    def cases(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/cases", f"{CASES}, file_name STRING"
        )

    def quarantined(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/quarantine", "file_name STRING, line STRING"
        )


def _source_file_name() -> Column:
    """Return each line's source file name. Part files in `file_name=<name>` count as one file."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = col("_metadata.file_path")
    parent = substring_index(substring_index(path, "/", -2), "/", 1)
    partition_value = percent_decode(
        percent_decode(substr(parent, lit(len("file_name=") + 1)))
    )
    basename = percent_decode(substring_index(path, "/", -1))
    return when(parent.startswith("file_name="), partition_value).otherwise(basename)
