"""Reporting job for cases delivered as text extracts by external agencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.operators.intake import regional_progress
from casetally.operators.quality import audit_cases
from casetally.sources.extracts import CORRUPT_RECORD_COLUMN, read_extract
from casetally.sources.reports import publish, overwrite_partitions
from casetally.sources.versioned import VersionedTable
from casetally.sources.workspace import materialise, make_unique_path


def extract_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish intake and turnaround per month and region from a directory of text extracts.

    The input is parsed once. Under `output_dir`, malformed lines are written to `quarantine`, data
    quality rule counts for the remaining records to `audit`, and monthly metrics to `report`.
    """
    path = output_dir or make_unique_path(spark, "extract-report")
    records = materialise(read_extract(spark, data_dir))
    malformed = records.select(col(CORRUPT_RECORD_COLUMN).alias("line")).dropna()
    get_quarantine_table(spark, path).replace(malformed)

    cases = records.filter(col(CORRUPT_RECORD_COLUMN).isNull())
    overwrite_partitions(audit_cases(cases), f"{path}/audit", ["rule"])
    return publish(regional_progress(cases), f"{path}/report")


def get_quarantine_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table that stores the decoded text of malformed lines, one version per run."""
    return VersionedTable(spark, f"{output_dir}/quarantine", "line STRING")
