"""Normalising free text for comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim

from casetally.functions.columns import ColumnOrName, as_column

_WHITESPACE = " \t\r\n"


def is_blank(text: ColumnOrName) -> Column:
    return ~as_column(text).rlike(f"[^{_WHITESPACE}]")


def normalise_text(text: ColumnOrName) -> Column:
    """Lowercase text, collapse consecutive whitespace into a single space, and trim."""
    return trim(regexp_replace(lower(text), f"[{_WHITESPACE}]+", " "))
