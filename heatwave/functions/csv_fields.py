"""CSV lines, numbers written as text, and date-time fields of CSV drops."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number: digits with at most one decimal point.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Date-time layouts accepted in the timed-value drops, read as UTC.
TIMED_VALUE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")


def csv_string_schema(n_columns: int) -> str:
    """DDL for ``n_columns`` positional string columns ``_c0 .. _cN``."""
    return ", ".join(f"_c{i} STRING" for i in range(n_columns))


def csv_columns(line: Column, n_columns: int) -> Column:
    """Parse a CSV line into a struct of ``n_columns`` strings.

    Fields split at commas; a double-quoted field may hold commas and loses
    its quotes, with a doubled quote inside it read as one; an empty field is null; spaces are kept; missing fields are
    null and fields past the last column are dropped.
    """
    return F.from_csv(line, F.lit(csv_string_schema(n_columns)), {"mode": "PERMISSIVE", "escape": '"'})


def decimal_number(text: Column) -> Column:
    """The text as a double when, trimmed of spaces, it is a decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_SHAPE), trimmed.try_cast("double"))


def signed_int(text: Column) -> Column:
    """An optionally signed decimal integer written with no surrounding spaces."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def timed_value_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` as UTC, else null."""
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in TIMED_VALUE_FORMATS])
    return F.when(text.rlike(shape), parsed)
