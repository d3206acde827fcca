"""Streaming jobs that incrementally process the data received since the last run.

Rerunning a job with the same `output_dir` resumes from its checkpoint. A source is the file or
directory `<table>.parquet` in `data_dir`. Jobs that also read static tables can stream from a
separate `inbox_dir`. To run a job continuously, use `start` on its class in `casetally.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from casetally.plans.inputs import read_dimensions, read_headers
from casetally.sources.workspace import make_unique_path
from casetally.streaming.cases import (
    FirstResponse,
    LiveBacklog,
    LiveStatusMix,
    RegionalVolume,
)
from casetally.streaming.job import FileSource
from casetally.streaming.landing import ExtractLoader, StepIngest
from casetally.streaming.steps import LiveStageTimes, MonthClose, StalledCases


def stream_step_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each step exactly once into a table partitioned by month."""
    job = StepIngest(spark, output_dir or make_unique_path(spark, "step-ingest"))
    return job.catch_up(FileSource(spark, data_dir))


def stream_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each text extract in a landing directory once, and return control totals per file."""
    job = ExtractLoader(spark, output_dir or make_unique_path(spark, "extract-files"))
    return job.catch_up(FileSource(spark, data_dir))


def stream_regional_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update monthly intake by region and segment as new cases arrive."""
    dimensions = read_dimensions(spark, data_dir, "region", "segment")
    job = RegionalVolume(
        spark, output_dir or make_unique_path(spark, "regional-volume"), dimensions
    )
    return job.catch_up(FileSource(spark, inbox_dir or data_dir))


def stream_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly backlog from the case header and case activity streams."""
    job = LiveBacklog(spark, output_dir or make_unique_path(spark, "backlog"))
    return job.catch_up(FileSource(spark, data_dir))


def stream_status_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update each month's status mix as corrections to the case headers arrive."""
    output_path = output_dir or make_unique_path(spark, "status-mix")
    job = LiveStatusMix(spark, output_path, read_headers(spark, data_dir))
    return job.catch_up(FileSource(spark, inbox_dir or data_dir))


def stream_first_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    within_days: int = 7,
) -> DataFrame:
    """Join new cases to activity to find first responses within `within_days` of opening."""
    job = FirstResponse(
        spark, output_dir or make_unique_path(spark, "first-response"), within_days
    )
    return job.catch_up(FileSource(spark, data_dir))


def stream_month_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grace_days: int = 5,
) -> DataFrame:
    """Finalise monthly step counts after a grace period and record late steps as adjustments."""
    job = MonthClose(
        spark, output_dir or make_unique_path(spark, "month-close"), grace_days
    )
    return job.catch_up(FileSource(spark, data_dir))


def stream_stage_times(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_delay_hours: int = 168,
) -> DataFrame:
    """Update stage transition times, allowing out-of-order steps up to `max_delay_hours` late."""
    job = LiveStageTimes(
        spark, output_dir or make_unique_path(spark, "stage-times"), max_delay_hours
    )
    return job.catch_up(FileSource(spark, data_dir))


def stream_stalled_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit_hours: int = 720,
) -> DataFrame:
    """Raise an alert when a case exceeds `limit_hours` on a step, and clear it on the next step."""
    job = StalledCases(
        spark, output_dir or make_unique_path(spark, "stalled-cases"), limit_hours
    )
    return job.catch_up(FileSource(spark, data_dir))
