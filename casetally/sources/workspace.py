"""Working space in the shared folder that `spark.checkpoint.dir` names.

Every executor can reach that folder and it outlives any of them, so what a job keeps there is
safe from the loss of a machine.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from casetally.sources.files import Location

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared folder. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="casetally-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder, to be deleted on application exit."""
    folder = make_unique_path(spark, "scratch")
    Location(spark, folder).create_scratch_folder()
    return folder


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise `rows` to a scratch table that is deleted on application exit.

    This truncates the lineage and gives the planner accurate size statistics, so the result is
    broadcast only if it is actually small.
    """
    spark = rows.sparkSession
    folder = create_scratch_dir(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialise_and_release(rows: DataFrame) -> DataFrame:
    """Like `materialise`, but clean up the shuffle files of `rows` as soon as the write finishes.

    Otherwise they stay on executor disks until garbage collection, and a job with several large
    shuffles needs disk space for all of them at once.
    """
    conf = rows.sparkSession.conf
    with _SHUFFLE_CLEANUP_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return materialise(rows)
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
