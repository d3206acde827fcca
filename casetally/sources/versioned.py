"""Versioned Parquet tables with atomic commits.

A commit writes its changed partitions to a new folder under `data/`, then writes a manifest to
`versions/` that maps each partition to its folder. Readers see the previous version until the
manifest exists, so an interrupted job leaves the table consistent and can safely be rerun.
Files are never overwritten. Only one writer per table is supported at a time.
"""

import json
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, length, lit
from pyspark.sql.types import StructType

from casetally.sources.files import Location

NO_VERSION = 0

# Guards against high-cardinality partition expressions; months and id ranges stay far below this.
MAX_PARTITIONS = 200_000

# Each task writes one file per partition. Above this many partitions, rebalance before writing.
_FEW_PARTITIONS = 8

_PARTITION_COLUMN = "part"
_RANGE_MIN_BITS = 20
_RANGE_LEADING_BITS = 8


def id_range_partition(column: str) -> Column:
    """Return an id range partition key, so that updates to recent cases skip older partitions.

    A range spans about a million ids, or under 1% of its lower bound if that is larger. This
    needs no tuning as a table grows, and the full 64-bit id space has fewer than 5,000 ranges.
    """
    shift_bits = greatest(
        lit(_RANGE_MIN_BITS), length(F.bin(column)) - _RANGE_LEADING_BITS
    )
    prefix = call_function("shiftright", col(column), shift_bits)
    return call_function("shiftleft", prefix, shift_bits)


class VersionedTable:
    """A table with versions 1, 2, ...; `partition_expr` groups rows that are replaced together."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_expr: Column | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._partition = partition_expr

    def latest_version(self) -> int:
        names = Location(self._spark, f"{self._folder}/versions").children()
        return max(
            (int(name.removesuffix(".json")) for name in names), default=NO_VERSION
        )

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally pruned to `partitions`."""
        return self._spark.read.schema(self._schema).parquet(
            *self.folders(version, partitions)
        )

    def folders(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the Parquet folders that make up a version, for use by external tools."""
        partition_paths = self.partitions(
            self.latest_version() if version is None else version
        )
        selected = (
            partition_paths.keys()
            if partitions is None
            else partition_paths.keys() & partitions
        )
        return [f"{self._folder}/{partition_paths[name]}" for name in sorted(selected)]

    def retired_folders(self, keep_versions: int = 2) -> list[str]:
        """List Parquet folders referenced only by versions older than the last `keep_versions`.

        A retention job may delete them, even during a concurrent write. A replayed batch reads
        the version before the latest, so at least two versions must be retained.
        """
        if keep_versions < 2:
            raise ValueError("a replayed step needs the last two versions")
        versions = range(1, self.latest_version() + 1)
        expired, retained = (
            {folder for version in version_range for folder in self.folders(version)}
            for version_range in (versions[:-keep_versions], versions[-keep_versions:])
        )
        return sorted(
            folder
            for folder in expired - retained
            if Location(self._spark, folder).exists()
        )

    def partitions(self, version: int) -> dict[str, str]:
        """Return a version's mapping from partition name to relative folder path."""
        return self._record(version)["partitions"]

    def notes(self, version: int) -> dict[str, str | None]:
        """Return the commit metadata of a version."""
        return self._record(version)["notes"]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that `df` would be written to."""
        partitions_df = df.select(
            self._partition.cast("string").alias(_PARTITION_COLUMN)
        ).distinct()
        partition_names = {
            row[_PARTITION_COLUMN] for row in partitions_df.take(MAX_PARTITIONS + 1)
        }
        if len(partition_names) > MAX_PARTITIONS:
            raise ValueError(
                f"{self._folder} would have more than {MAX_PARTITIONS} partitions"
            )
        return partition_names

    def commit(
        self,
        version: int,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        notes: Mapping[str, str | None] | None = None,
    ) -> None:
        """Commit `version`, replacing the prior version's `partitions` (all by default) with `df`.

        Committing an existing version is a no-op, so replaying a batch is idempotent.
        """
        manifest_file = self._record_file(version)
        if manifest_file.exists():
            return
        partition_paths = {}
        if partitions is not None:
            previous_paths = self.partitions(version - 1)
            partition_paths = {
                name: folder
                for name, folder in previous_paths.items()
                if name not in partitions
            }
        if partitions is None or partitions:
            written_paths = self._write(
                df, gather=not partitions or len(partitions) > _FEW_PARTITIONS
            )
            if written_paths.keys() & partition_paths.keys():
                raise ValueError(
                    "rows fall outside the partitions that they are meant to replace"
                )
            partition_paths |= written_paths
        manifest_file.create_text(
            json.dumps({"partitions": partition_paths, "notes": dict(notes or {})})
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit `df` as a new version that replaces the whole table, and read it back."""
        version = self.latest_version() + 1
        self.commit(version, df)
        return self.read(version)

    def _write(self, df: DataFrame, gather: bool) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        path = f"{self._folder}/{folder}"
        if self._partition is None:
            df.write.parquet(path)
            return {"all": folder}
        output_df = df.withColumn(_PARTITION_COLUMN, self._partition)
        if gather:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        names = Location(self._spark, path).children()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in names
        }

    def _record(self, version: int) -> dict:
        if version == NO_VERSION:
            return {"partitions": {}, "notes": {}}
        return json.loads(self._record_file(version).read_text())

    def _record_file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/versions/{version:012d}.json")
