"""Published reports: plain Parquet folders, partitioned by month, that any tool can read."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from casetally.sources.files import Location

# Report files are small, so file creation dominates write time; spread it across several tasks.
_REPORT_WRITERS = 12


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in `df`, leaving all others unchanged.

    Rebalancing writes one file per small partition and splits large ones across many tasks.
    """
    _overwrite_parquet(df.hint("rebalance", *partition_by), path, partition_by)


def replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write `df` to its batch partition, overwriting any previous attempt at that batch."""
    _overwrite_parquet(df.withColumn("batch", lit(batch_id)), path, ["batch"])


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet in `schema` column order, or return an empty DataFrame if `path` is missing."""
    schema = as_struct(schema)
    paths = [path] if Location(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)


def read_months(
    spark: SparkSession, path: str, schema: str, month_filter: Callable[[str], bool]
) -> DataFrame:
    """Read month partitions whose ISO date passes `month_filter`, without listing the others."""
    names = Location(spark, path).children()
    folders = [
        f"{path}/{name}" for name in names if month_filter(name.removeprefix("month="))
    ]
    reader = spark.read.option("basePath", path) if folders else spark.read
    return reader.schema(schema).parquet(*folders)


def write_report(
    report: DataFrame, path: str, withdraw: DataFrame | None = None
) -> None:
    """Overwrite an aggregated report's month partitions, one file each; others are unchanged.

    Months in `withdraw` that are absent from `report` are emptied for all readers. Dynamic
    partition overwrite only replaces partitions that receive rows, so each of these months is
    overwritten with a placeholder row, whose file is then deleted.
    """
    spark = report.sparkSession
    files_by_partition = {}
    if withdraw is not None:
        empty_months = withdraw.select("month").subtract(report.select("month"))
        folders = [f"{path}/month={month}" for (month,) in empty_months.collect()]
        files_by_partition = {
            folder: set(Location(spark, folder).children()) for folder in folders
        }
        report = report.unionByName(empty_months, allowMissingColumns=True)
    _overwrite_parquet(report.repartition(_REPORT_WRITERS, "month"), path, ["month"])
    for folder, previous_files in files_by_partition.items():
        for placeholder_file in (
            set(Location(spark, folder).children()) - previous_files
        ):
            Location(spark, f"{folder}/{placeholder_file}").discard_file()


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all currently published months of a report."""
    return read_parquet_or_empty(spark, path, schema)


def publish(report: DataFrame, path: str) -> DataFrame:
    """Write a report and read back the full contents of its folder."""
    write_report(report, path)
    return read_report(report.sparkSession, path, report.schema)


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)
