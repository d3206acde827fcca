"""Run NumPy code on text columns inside Spark tasks, one size-bounded slice at a time."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from casetally.llm.arrays import split_by_size
from casetally.llm.expressions import expand_struct
from casetally.sources.files import Location
from casetally.sources.workspace import create_scratch_dir

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_PACKAGE = Path(__file__).parent.parent
_ARCHIVE_PREFIX = f"{_PACKAGE.name}-code-"


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(_ARCHIVE_PREFIX in name for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    path = f"{create_scratch_dir(spark)}/{_ARCHIVE_PREFIX}{uuid.uuid4().hex}.zip"
    Location(spark, path).create(buffer.getvalue())
    sc.addPyFile(path)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` of text each, without splitting any text."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | pa.Table],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `docs` and return the resulting rows."""
    ship_library(docs.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], max_bytes):
                yield from pa.table(func(batch[rows])).to_batches()

    return docs.mapInArrow(map_partition, schema)


def add_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Add the columns in `schema_ddl`, computed by applying `func` to each slice of texts.

    Null texts are passed as empty strings. Existing columns with the same names are replaced, and
    the other columns never leave the JVM.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_text_slices(texts):
                columns = func(texts[rows])
                arrays = [pa.array(columns[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return expand_struct(docs, compute_columns(valid_text()), schema.names)


def count_features(
    docs: DataFrame, extract_features: Callable[[pa.Array], np.ndarray], n_features: int
) -> np.ndarray:
    """Count each of `n_features` features across all texts, treating null as empty.

    `extract_features` returns the feature indices found in a slice of texts. Counts are
    pre-aggregated in each task before the shuffle.
    """
    ship_library(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features, np.int64)
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                counts += np.bincount(
                    extract_features(batch["text"][rows]), minlength=n_features
                )
        feature_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": feature_indices, "n": counts[feature_indices]}
        )

    partial_counts = docs.select(valid_text()).mapInArrow(
        count_partition, "feature BIGINT, n BIGINT"
    )
    feature_counts = (
        partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(n_features, np.int64)
    totals[feature_counts["feature"].to_numpy()] = feature_counts["n"].to_numpy()
    return totals


def valid_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")
