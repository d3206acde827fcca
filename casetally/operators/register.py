"""The persisted case register, updated by merging batches of changes."""

from pyspark.sql import DataFrame, SparkSession

from casetally.operators.changes import (
    is_valid_change,
    live_cases,
    merge_changes,
    initialise_register,
)
from casetally.sources.case_table import CaseTable, AffectedCases, touched_cases
from casetally.sources.reports import read_parquet_or_empty, replace_batch
from casetally.sources.schemas import TABLES

INITIAL_VERSION = 1

_SCHEMA = (
    "case_id BIGINT, opened_on DATE, status STRING, amount DECIMAL(18,2), account_id BIGINT, "
    "unit_id BIGINT, changed_at TIMESTAMP_NTZ, change_id BIGINT, op STRING"
)


class CaseRegister:
    """A versioned case register. Merges are atomic and write only the affected cases."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = CaseTable(spark, f"{folder}/cases", _SCHEMA)
        self._quarantine = f"{folder}/quarantine"

    def start(self, headers: DataFrame) -> None:
        """Write the initial cases, unless the register is already initialised."""
        self._table.commit(INITIAL_VERSION, initialise_register(headers))

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Merge a batch of changes as `version`, which defaults to the next version."""
        version = version or self._table.versions.latest_version() + 1
        replace_batch(changes.filter(~is_valid_change()), self._quarantine, version)

        valid_changes = changes.filter(is_valid_change())
        with touched_cases(valid_changes) as affected:
            merged = merge_changes(
                self._table.read(version - 1, affected), valid_changes
            )
            self._table.commit(version, merged, affected)

    def cases(
        self, version: int | None = None, affected: AffectedCases | None = None
    ) -> DataFrame:
        """Return the cases as of `version`, which defaults to the latest version."""
        return live_cases(self._table.read(version, affected))

    def retired_folders(self, keep_versions: int = 2) -> list[str]:
        """List the folders used only by older versions, which a retention job may delete."""
        return self._table.retired_folders(keep_versions)

    def quarantined(self) -> DataFrame:
        """Return the distinct changes quarantined for having an unknown operation."""
        return read_parquet_or_empty(
            self._spark, self._quarantine, TABLES["case_changes"]
        ).distinct()
