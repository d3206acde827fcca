"""Splitting delimited lines and strictly parsing their fields.

Spark's built-in casts are lenient: they accept `2024-1` as a date and `1e3` as a number, and round
`0.125` to cents. A report should quarantine such values, so each must match a pattern first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from casetally.functions.columns import ColumnOrName

# A double-quoted field, in which a literal quote is escaped by doubling it.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def split_fields(line: ColumnOrName, separator: str) -> Column:
    """Split a line into raw fields, preserving quotes."""
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            "the separator must be one character other than a double quote"
        )
    escaped_separator = f"\\x{{{ord(separator):x}}}"
    field_pattern = (
        f"({_QUOTED_FIELD_PATTERN}|[^{escaped_separator}]*+){escaped_separator}"
    )
    return regexp_extract_all(concat(line, lit(separator)), lit(field_pattern), 1)


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner quotes; null if the field is empty."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`; null unless it matches the expected format for that type."""
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    pattern = _get_type_pattern(data_type)
    return when(text.rlike(f"\\A(?:{pattern})\\z"), value) if pattern else value


def _get_type_pattern(data_type: DataType) -> str | None:
    if isinstance(data_type, DateType):
        return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return f"[+-]?[0-9]+(\\.[0-9]{{1,{data_type.scale}}})?"
    if isinstance(data_type, IntegralType | DecimalType):
        return "[+-]?[0-9]+"
    return None
