"""Merge-on-read table keyed by case, where each batch writes only the affected cases.

Base data is partitioned by id range. Each version adds one delta partition containing the new
rows and a delete marker for each case whose earlier rows they replace. Deltas are periodically
compacted into the affected id ranges to keep reads cheap.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from casetally.operators.joins import lookup_join
from casetally.sources.versioned import VersionedTable, id_range_partition
from casetally.sources.workspace import cached

COMPACTION_INTERVAL_SETTING = "spark.casetally.foldEvery"
DEFAULT_COMPACTION_INTERVAL = 50

_CHANGES_PREFIX = "changes-"
_COMPACTED_VERSION = 0


@dataclass(frozen=True)
class AffectedCases:
    """Distinct `case_id` values and the names of the id range partitions that contain them."""

    ids: DataFrame
    ranges: frozenset[str]


@contextmanager
def touched_cases(batch: DataFrame) -> Iterator[AffectedCases]:
    """Yield a batch's cases. The ids are cached so the planner broadcasts them only if they fit."""
    with cached(batch.select("case_id").distinct()) as ids:
        ranges = ids.select(id_range_partition("case_id")).distinct().collect()
        yield AffectedCases(ids, frozenset(str(start) for (start,) in ranges))


class CaseTable:
    """A table that supports upserts by `case_id`, backed by the `VersionedTable` in `versions`."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._fold_every = int(
            spark.conf.get(
                COMPACTION_INTERVAL_SETTING, str(DEFAULT_COMPACTION_INTERVAL)
            )
        )
        delta_partition = concat(lit(_CHANGES_PREFIX), "_version")
        base_partition = when(
            col("_version") == _COMPACTED_VERSION,
            id_range_partition("case_id").cast("string"),
        )
        storage_schema = f"{schema}, _version BIGINT, _is_marker BOOLEAN"
        self.versions = VersionedTable(
            spark, folder, storage_schema, base_partition.otherwise(delta_partition)
        )

    def read(
        self, version: int | None = None, cases: AffectedCases | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally filtered to `cases`."""
        version = self.versions.latest_version() if version is None else version
        delta_partitions = self._changes(version)
        stored_df = self.versions.read(
            version, cases and cases.ranges | delta_partitions
        )
        if cases:
            stored_df = lookup_join(stored_df, cases.ids, "case_id", "left_semi")
        if delta_partitions:
            stored_df = _filter_current_rows(
                stored_df, self.versions.read(version, delta_partitions)
            )
        return stored_df.drop("_version", "_is_marker")

    def commit(
        self,
        version: int,
        df: DataFrame,
        replaced_cases: AffectedCases | None = None,
        notes: Mapping[str, str | None] | None = None,
    ) -> None:
        """Commit `version` by deleting the rows of `replaced_cases`, if any, and inserting `df`.

        Committing an existing version is a no-op, so replaying a batch is idempotent.
        """
        if not self.versions.partitions(version - 1):
            self.versions.commit(
                version, _with_version_metadata(df, _COMPACTED_VERSION), notes=notes
            )
            return

        output_df = _with_version_metadata(df, version)
        partitions = {f"{_CHANGES_PREFIX}{version}"}
        if replaced_cases:
            delete_markers = _with_version_metadata(
                replaced_cases.ids, version, is_marker=True
            )
            output_df = output_df.unionByName(delete_markers, allowMissingColumns=True)
        delta_partitions = self._changes(version - 1)
        if len(delta_partitions) + 1 >= self._fold_every:
            delta_df = self.versions.read(version - 1, delta_partitions).unionByName(
                output_df
            )
            ranges = self.versions.partitions_of(
                _with_version_metadata(delta_df, _COMPACTED_VERSION)
            )
            affected_df = self.versions.read(version - 1, ranges).unionByName(delta_df)
            output_df = _with_version_metadata(
                _filter_current_rows(affected_df, delta_df), _COMPACTED_VERSION
            )
            partitions = ranges | delta_partitions
        self.versions.commit(version, output_df, partitions, notes)

    def retired_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders referenced only by expired versions, which a retention job may delete."""
        return self.versions.retired_folders(keep_versions)

    def _changes(self, version: int) -> set[str]:
        return {
            name
            for name in self.versions.partitions(version)
            if name.startswith(_CHANGES_PREFIX)
        }


def _with_version_metadata(
    df: DataFrame, version: int, is_marker: bool = False
) -> DataFrame:
    metadata_columns = {
        "_version": lit(version).cast("long"),
        "_is_marker": lit(is_marker),
    }
    return df.withColumns(metadata_columns)


def _filter_current_rows(stored_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    """Return the data rows that are not superseded by a later delete marker in `delta_df`."""
    latest_markers = (
        delta_df.filter("_is_marker")
        .groupBy("case_id")
        .agg(F.max("_version").alias("_since"))
    )
    joined_df = lookup_join(
        stored_df.filter(~col("_is_marker")), latest_markers, "case_id"
    )
    return joined_df.filter(
        col("_version") >= coalesce("_since", lit(_COMPACTED_VERSION))
    ).drop("_since")
