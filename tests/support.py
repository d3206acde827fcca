"""Helpers for building small tables and for comparing results with DuckDB."""

import io
import itertools
import math
import os
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetally.sources.schemas import TABLES

DUCKDB_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}

_STDOUT_LOCK = threading.Lock()


def scale_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. Dates and amounts may be strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    columns = [
        pa.array([row.get(name) for row in records]) for name in arrow_schema.names
    ]
    return pa.table(columns, names=arrow_schema.names).cast(arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame. `schema` is a DDL string or the name of a raw table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLES.get(schema, schema)
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[tuple | Mapping]]
) -> str:
    """Append one Parquet file to each given raw table in `data_dir` and return the directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden path, then rename, so a running stream never reads a partial file.
        staging_path = table_dir / "_incoming"
        pq.write_table(make_arrow_table(name, rows), staging_path)
        staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet part file in `directory` to its modification time."""
    paths = Path(directory).rglob("part-*.parquet")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan. After an action on `df`, this is the final AQE plan."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates, timestamps and decimals to strings."""

    def to_primitive(value):
        return (
            value
            if value is None or isinstance(value, bool | int | float | str)
            else str(value)
        )

    rows = df.select(*columns or "*").collect()
    return sorted((tuple(map(to_primitive, row)) for row in rows), key=_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        assert columns == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise `Stopped` on the given call (1-based)."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped(f"stopped before {name}")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure):
        yield


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted


def _sort_key(row: tuple) -> list:
    values = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in values]
