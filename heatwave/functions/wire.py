"""Wire records: ``yyyy-MM-dd HH:mm:ss,city,temperature`` with no quoting.

A delivered value may hold several records separated by line breaks.  These
expressions split and type the fields without any Python code, so parsing
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks that separate records inside one delivered value.
RECORD_BREAK = r"\r\n|\n|\r"
# The wire's event-time layout, read at face value as UTC.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WIRE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# An optionally signed decimal integer (ASCII digits only).
INTEGER_SHAPE = r"^[+-]?[0-9]+$"

# Reasons a record fails strict reading, in the order they are checked.
BAD_TIMESTAMP = "bad_timestamp"
MISSING_CITY = "missing_city"
BAD_TEMPERATURE = "bad_temperature"
INVALID_REASONS = (BAD_TIMESTAMP, MISSING_CITY, BAD_TEMPERATURE)


def split_records(value: Column) -> Column:
    """Records of a value: split at line breaks, trailing empty records dropped.

    An empty value is one empty record; a value made only of line breaks has none.
    """
    has_break = F.contains(value, F.lit("\n")) | F.contains(value, F.lit("\r"))
    return (
        F.when(~has_break, F.array(value))
        .when(value.rlike(r"^[\r\n]+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(value, r"[\r\n]+\z", ""), RECORD_BREAK, -1))
    )


def wire_timestamp(field: Column, fmt: str = WIRE_TIME_FORMAT) -> Column:
    """The field as a timestamp when it is exactly ``fmt``; null otherwise."""
    shape = WIRE_TIME_SHAPE if fmt == WIRE_TIME_FORMAT else None
    parsed = F.try_to_timestamp(field, F.lit(fmt))
    if shape is None:
        return parsed
    return F.when(field.rlike(shape), parsed)


def strict_int(field: Column, trim_spaces: bool = True) -> Column:
    """An optionally signed decimal integer within int range, else null."""
    text = F.trim(field) if trim_spaces else field
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("int"))


def typed_record(record: Column, fields: Column) -> Column:
    """struct(record, ts, city, temperature) from a record and its comma-split fields."""
    return F.struct(
        record.alias("record"),
        wire_timestamp(F.get(fields, 0)).alias("ts"),
        F.get(fields, 1).alias("city"),
        strict_int(F.get(fields, 2)).alias("temperature"),
    )


def quoted_fields(record: Column) -> Column:
    """Fields of a record read with quotes honoured.

    A field wholly wrapped in double quotes may hold commas and loses its quotes,
    and a doubled quote inside it stands for one.  Any other quote is ordinary text.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'), F.lit(1))
    return F.transform(fields, lambda f: F.when(
        f.rlike(r'^"(?:[^"]++|"")*+"\z'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def decimal_number(field: Column) -> Column:
    """An optionally signed decimal number between spaces as a double, else null."""
    text = F.trim(field)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast("double"))


def invalid_reason(ts: Column, city: Column, temperature: Column) -> Column:
    """The first failing strict check, or null for a valid record."""
    return (
        F.when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(city.isNull() | (city == ""), F.lit(MISSING_CITY))
        .when(temperature.isNull(), F.lit(BAD_TEMPERATURE))
    )


def is_valid(ts: Column, city: Column, temperature: Column) -> Column:
    return ts.isNotNull() & city.isNotNull() & (city != "") & temperature.isNotNull()
