"""Read and write third-party extracts: delimited text in a legacy code page, or Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, inline, lit, size, struct, when
from pyspark.sql.types import StringType, StructType

from casetally.functions.codepage import (
    SINGLE_BYTE_ENCODING,
    WINDOWS_1250,
    encode_as_latin1_chars,
    decode_bytes,
)
from casetally.functions.delimited import unquote_field, parse_strict, split_fields
from casetally.sources.reports import as_struct
from casetally.sources.schemas import CASES

CORRUPT_RECORD_COLUMN = "_corrupt_record"
SKIPPED_COLUMN = "_skipped"

# LF is the only line terminator, and input files may be nested in subfolders.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class TextLayout:
    """Schema, delimiter and encoding of a text extract whose header lists the column names."""

    schema: StructType | str = CASES
    sep: str = ";"
    encoding: str = WINDOWS_1250

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the raw `value` of each line into typed columns; other columns pass through.

        `_skipped` flags empty and header lines. Any other line with an unparsable field or the
        wrong field count keeps its parsable values, with the full line in `_corrupt_record`.
        """
        schema = as_struct(self.schema)
        passthrough_columns = [name for name in lines.columns if name != "value"]
        raw_bytes = col("value").cast("binary")
        length = F.length(raw_bytes) - col("value").endswith("\r").cast("int")
        line = decode_bytes(raw_bytes.substr(lit(1), length), self.encoding)
        split_df = lines.select(*passthrough_columns, line.alias("_line"))
        split_df = split_df.withColumn("_fields", split_fields("_line", self.sep))

        raw_columns = {
            f"_text_{i}": unquote_field(get("_fields", i)) for i in range(len(schema))
        }
        parsed_columns = {}
        is_malformed = size("_fields") != len(schema)
        for raw_name, field in zip(raw_columns, schema):
            parsed_columns[field.name] = parse_strict(col(raw_name), field.dataType)
            is_malformed |= col(raw_name).isNotNull() & col(field.name).isNull()

        is_skipped = col("_line").isin("", self.sep.join(schema.names))
        record = struct(
            *schema.names,
            when(is_malformed & ~is_skipped, col("_line")).alias(CORRUPT_RECORD_COLUMN),
            is_skipped.alias(SKIPPED_COLUMN),
        )
        # The generator blocks predicate pushdown. Pushed-down filters would decode and split the
        # line again for every field they reference.
        return (
            split_df.withColumns(raw_columns)
            .withColumns(parsed_columns)
            .select(*passthrough_columns, inline(array(record)))
        )


def read_extract(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str = CASES,
    fmt: str = "csv",
    **options: str,
) -> DataFrame:
    """Read extract files into one DataFrame with an explicit schema.

    With `fmt="parquet"`, columns are matched by name regardless of order; missing columns are
    null and undeclared ones are dropped. With `fmt="csv"`, the options are `sep` and `encoding`,
    empty and header lines are skipped anywhere in a file, and malformed lines are kept with their
    text in `_corrupt_record`. Large files of either format are split across tasks.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "parquet":
        return spark.read.schema(schema).options(**options).parquet(*paths)
    if fmt != "csv":
        raise ValueError(f"unknown extract format {fmt!r}; use 'csv' or 'parquet'")
    lines = spark.read.options(**TEXT_OPTIONS).text(paths)
    return (
        TextLayout(schema, **options)
        .parse(lines)
        .filter(~col(SKIPPED_COLUMN))
        .drop(SKIPPED_COLUMN)
    )


def write_delimited_text(
    df: DataFrame, path: str, sep: str = ";", encoding: str = WINDOWS_1250
) -> None:
    """Write `df` to a new folder as delimited text, one file with a header per partition.

    Fields containing the delimiter, a quote or a line break are quoted. Characters that the
    encoding cannot represent are written as question marks.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    header = [
        name.encode(encoding, "replace").decode(SINGLE_BYTE_ENCODING)
        for name in df.columns
    ]
    encoded_df = df.withColumns(
        {name: encode_as_latin1_chars(name, encoding) for name in string_columns}
    )
    encoded_df.toDF(*header).write.csv(
        path,
        sep=sep,
        header=True,
        encoding=SINGLE_BYTE_ENCODING,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
