"""CSV drops read as tables: grade sheets, timed values and city temperatures.

The drops arrive as lines of files; each non-empty line is parsed with
Spark's CSV parser (``from_csv``), so quoting follows CSV rules and the work
runs in the JVM, one line at a time, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.functions.csv_fields import csv_columns, decimal_number, signed_int, timed_value_timestamp
from heatwave.functions.wire import quoted_fields

GRADE_COLUMNS = 9
TIMED_VALUE_COLUMNS = 2


def csv_table(lines: DataFrame, n_columns: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Headerless CSV: every non-empty line is a row of ``_c0 .. _c{n-1}`` strings."""
    parsed = lines.where(F.col("line") != "").select(*keep, csv_columns(F.col("line"), n_columns).alias("r"))
    return parsed.select(*keep, *[F.col(f"r._c{i}").alias(f"_c{i}") for i in range(n_columns)])


def grades(lines: DataFrame) -> DataFrame:
    return csv_table(lines, GRADE_COLUMNS)


def timed_values(lines: DataFrame) -> DataFrame:
    """Timed-value rows with the parsed UTC timestamp and its epoch seconds."""
    return with_time_stamp(csv_table(lines, TIMED_VALUE_COLUMNS))


def with_time_stamp(table: DataFrame) -> DataFrame:
    stamp = timed_value_timestamp(F.col("_c0"))
    return table.select(
        "_c0", "_c1", stamp.alias("time_stamp"), F.unix_seconds(stamp).alias("epoch_seconds")
    )


def city_temps(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed city-temperature rows (city string, temperature int) of non-empty lines."""
    table = csv_table(lines, 2, keep)
    return table.select(*keep, F.col("_c0").alias("city"), signed_int(F.col("_c1")).alias("temperature"))


def city_temp_rejects(lines: DataFrame) -> DataFrame:
    """Non-empty lines whose temperature cannot be read."""
    typed = city_temps(lines, keep=("file_name", "line_no", "line"))
    return typed.where(F.col("temperature").isNull()).select("file_name", "line_no", "line")


def numeric(col: str):
    return decimal_number(F.col(col))


# What each kind of drop should hold: fields in a row, and when a row can't be read.
DROP_KINDS = {
    "city_temp_lines": (2, lambda row: signed_int(row["_c1"]).isNull()),
    "timed_value_lines": (2, lambda row: timed_value_timestamp(row["_c0"]).isNull() | decimal_number(row["_c1"]).isNull()),
    "grade_lines": (9, lambda row: decimal_number(row["_c8"]).isNull()),
}


def drop_audit(lines: DataFrame, kind: str) -> DataFrame:
    """Per file of ``lines`` (``file_name``, ``line``): its rows, and those too short, too long or unreadable.

    Rows are the lines that aren't empty, header lines included.  A field in double quotes may hold
    commas.  A file of only empty lines has zeros.
    """
    fields, unreadable = DROP_KINDS[kind]
    found, is_row = F.size(quoted_fields(F.col("line"))), F.col("line") != ""
    return lines.groupBy("file_name").agg(
        F.count_if(is_row).alias("row_count"),
        F.count_if(is_row & (found < fields)).alias("short_rows"),
        F.count_if(is_row & (found > fields)).alias("long_rows"),
        F.count_if(is_row & unreadable(csv_columns(F.col("line"), fields))).alias("unreadable_rows"),
    )


def grade_book(lines: DataFrame) -> DataFrame:
    """Grade sheets as one typed table, without header rows and repeats and with missing totals restored.

    Of a file's rows that agree in all columns the first stays.  A total that can't be read is the
    sum of the five scores if all of them can.
    """
    columns = [f"_c{i}" for i in range(GRADE_COLUMNS)]
    rows = csv_table(lines, GRADE_COLUMNS, ("file_name", "line_no")).where("coalesce(lower(_c0), '') <> 'student_no'")
    rows = rows.groupBy("file_name", *columns).agg(F.min("line_no").alias("line_no"))
    scores = {name: numeric(f"_c{i}") for i, name in enumerate(("hw1", "hw2", "hw3", "hw4", "exam"), 3)}
    given, summed = numeric("_c8"), sum(scores.values(), F.lit(0.0))
    return rows.select(
        "file_name", "line_no", F.col("_c0").alias("student_no"), F.col("_c1").alias("name"), F.col("_c2").alias("program"),
        *[score.alias(name) for name, score in scores.items()], F.coalesce(given, summed).alias("total"),
        (given.isNull() & summed.isNotNull()).alias("total_restored"))
