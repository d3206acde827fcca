"""Shared streaming infrastructure: file sources, checkpointing and idempotent batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from casetally.sources.extracts import TEXT_OPTIONS
from casetally.sources.schemas import TABLES
from casetally.sources.tables import table_path


class FileSource:
    """A streaming file source. `options` can set rate limits such as `maxFilesPerTrigger`."""

    def __init__(
        self, spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._options = dict(options or {})

    def table(self, table_name: str) -> DataFrame:
        """Stream the files under `<table_name>.parquet` with the table's declared schema."""
        reader = self._spark.readStream.schema(TABLES[table_name]).options(
            **self._options
        )
        return reader.option("recursiveFileLookup", "true").parquet(
            table_path(self._folder, table_name)
        )

    def lines(self) -> DataFrame:
        """Stream raw lines from text files in the folder and its subfolders."""
        return self._spark.readStream.options(**TEXT_OPTIONS, **self._options).text(
            self._folder
        )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables in one folder.

    Spark replays the last batch after a restart. To be idempotent, a job derives each table's
    `version` only from the previous version and the current batch. This also lets it write its
    tables concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def feed(self, source: FileSource) -> DataFrame:
        """Build the input stream whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Update the job's tables to `version`, the 1-based batch number."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result."""

    def start(self, source: FileSource, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval `every` (e.g. "5 minutes"), or `availableNow` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.feed(source)
            .writeStream.foreachBatch(
                lambda batch, batch_id: self.apply(batch, batch_id + 1)
            )
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def retired_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders referenced only by expired versions, which a retention job may delete."""
        stores = (
            attribute
            for attribute in vars(self).values()
            if hasattr(attribute, "retired_folders")
        )
        return [
            folder
            for store in stores
            for folder in store.retired_folders(keep_versions)
        ]

    def catch_up(self, source: FileSource) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(source).awaitTermination()
        return self.result()


def update_totals(
    totals: DataFrame,
    keys: Sequence[str],
    additions: DataFrame,
    retractions: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update totals by key. The measures are the non-key columns of `additions`."""
    measures = [name for name in additions.columns if name not in keys]
    combined_df = totals.select(*additions.columns).unionByName(additions)
    if retractions is not None:
        combined_df = combined_df.unionByName(
            retractions.withColumns({name: -col(name) for name in measures})
        )
    return combined_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
