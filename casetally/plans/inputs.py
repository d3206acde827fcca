"""Read and join the raw tables to build the input for the case reports.

Spark cannot eliminate a join whose columns are unused, so each job lists the dimensions it needs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casetally.operators.cases import Dimension, build_cases, with_dimensions
from casetally.process import CLOSED_STATUSES
from casetally.sources.tables import read_table

# Dimension name -> (dimension table, join key in the case headers).
DIMENSIONS = {"segment": ("accounts", "account_id"), "region": ("org_units", "unit_id")}


def read_dimensions(spark: SparkSession, data_dir: str, *names: str) -> list[Dimension]:
    dimensions = []
    for name in names:
        table_name, join_key = DIMENSIONS[name]
        dimensions.append(
            (read_table(spark, data_dir, table_name).select(join_key, name), join_key)
        )
    return dimensions


def read_headers(spark: SparkSession, data_dir: str, *dimensions: str) -> DataFrame:
    """Read case headers joined to the given dimensions, for reports that need no closing date."""
    headers = read_table(spark, data_dir, "case_headers")
    return with_dimensions(headers, read_dimensions(spark, data_dir, *dimensions))


def read_cases(
    spark: SparkSession,
    data_dir: str,
    *dimensions: str,
    closed_statuses: Sequence[str] = CLOSED_STATUSES,
) -> DataFrame:
    """Read case headers enriched with `closed_on` and the given dimensions."""
    return build_cases(
        read_table(spark, data_dir, "case_headers"),
        read_table(spark, data_dir, "case_activity"),
        read_dimensions(spark, data_dir, *dimensions),
        closed_statuses,
    )
