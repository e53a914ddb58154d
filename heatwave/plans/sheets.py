"""SQL over CSV drops: grade sheets, timed values and city temperatures.

The CSV tables are registered as views and queried with Spark SQL, the way
an analyst would query them; numbers written as text are recognised with
``NUMERIC_SQL`` so that ``n/a``, empty and header cells drop out instead of
failing the query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.operators import sheets
from heatwave.session import use_utc
from heatwave.sources.files import csv_folder, encoded_path, fixed_folder, text_files
from heatwave.sources.tables import read_table

# SQL for "the column as a double when, trimmed of spaces, it is a decimal number".
NUMERIC_SQL = (
    "CASE WHEN trim({col}) RLIKE '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$' "
    "THEN try_cast(trim({col}) AS DOUBLE) END"
)

GRADES_VIEW = "grade_sheets"
TIMED_VALUES_VIEW = "timed_values"

GRADES_NUMERIC_FILTER_SQL = f"SELECT _c1 FROM {GRADES_VIEW} WHERE {NUMERIC_SQL.format(col='_c8')} > 10"

GRADES_BY_PROGRAM_SQL = f"""
SELECT _c2 AS program,
       count(*) AS n,
       count({NUMERIC_SQL.format(col='_c8')}) AS totals,
       avg({NUMERIC_SQL.format(col='_c8')}) AS avg_total
FROM {GRADES_VIEW}
GROUP BY _c2
"""

STUDENT_BEST_TOTAL_SQL = f"""
SELECT _c0 AS student_no,
       count(*) AS n,
       max({NUMERIC_SQL.format(col='_c8')}) AS best_total
FROM {GRADES_VIEW}
WHERE _c0 IS NOT NULL
GROUP BY _c0
"""

TIMED_VALUE_AVERAGE_SQL = (
    f"SELECT avg({NUMERIC_SQL.format(col='_c1')}) AS avg_value FROM global_temp.{TIMED_VALUES_VIEW}"
)

TIMED_VALUE_HOURLY_SQL = f"""
SELECT date_trunc('hour', time_stamp) AS hour,
       count(*) AS n,
       count({NUMERIC_SQL.format(col='_c1')}) AS `values`,
       avg({NUMERIC_SQL.format(col='_c1')}) AS avg_value
FROM global_temp.{TIMED_VALUES_VIEW}
WHERE time_stamp IS NOT NULL
GROUP BY 1
"""


def grade_table(spark: SparkSession, root: str) -> DataFrame:
    """Grade sheets as headerless CSV: nine string columns, header lines included."""
    return sheets.grades(read_table(spark, root, "grade_lines"))


def register_grades(spark: SparkSession, root: str) -> DataFrame:
    table = grade_table(spark, root)
    table.createOrReplaceTempView(GRADES_VIEW)
    return table


def sql_report(table: DataFrame, view: str, sql: str, show: bool = True) -> DataFrame:
    """Describe, cache and count a table, then query it with ``sql`` through the cross-session (global) view ``view``.

    The printed schema, count and preview are the report; the returned frame is the queried table.
    """
    table = table.cache()
    if show:
        table.printSchema()
        print(f"rows: {table.count()}")
    table.createOrReplaceGlobalTempView(view)
    result = table.sparkSession.sql(sql)
    if show:
        result.show(20)
    return result


def grades_sql_report(spark: SparkSession, root: str, show: bool = True) -> DataFrame:
    """All rows of the grade sheets, through the SQL report."""
    return sql_report(grade_table(spark, root), GRADES_VIEW, f"SELECT * FROM global_temp.{GRADES_VIEW}", show)


def grade_book(spark: SparkSession, root: str) -> DataFrame:
    """All grade sheets as one clean typed table."""
    return sheets.grade_book(read_table(spark, root, "grade_lines"))


def csv_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the grade sheets read as headerless CSV (header lines count)."""
    register_grades(spark, root)
    return spark.sql(f"SELECT count(*) AS n FROM {GRADES_VIEW}")


def grades_numeric_filter(spark: SparkSession, root: str) -> DataFrame:
    """Names (``_c1``) of rows whose total (``_c8``) is a number above 10."""
    register_grades(spark, root)
    return spark.sql(GRADES_NUMERIC_FILTER_SQL)


def grades_by_program(spark: SparkSession, root: str) -> DataFrame:
    register_grades(spark, root)
    return spark.sql(GRADES_BY_PROGRAM_SQL)


def student_best_total(spark: SparkSession, root: str) -> DataFrame:
    register_grades(spark, root)
    return spark.sql(STUDENT_BEST_TOTAL_SQL)


def timed_value_table(spark: SparkSession, root: str) -> DataFrame:
    """Timed values with the parsed UTC time stamp and its epoch seconds."""
    use_utc(spark)
    return sheets.timed_values(read_table(spark, root, "timed_value_lines"))


def register_timed_values(spark: SparkSession, root: str) -> DataFrame:
    table = timed_value_table(spark, root)
    table.createOrReplaceGlobalTempView(TIMED_VALUES_VIEW)
    return table


def timed_value_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the numeric values through a cross-session view."""
    register_timed_values(spark, root)
    return spark.sql(TIMED_VALUE_AVERAGE_SQL)


def timed_value_hourly_average(spark: SparkSession, root: str) -> DataFrame:
    register_timed_values(spark, root)
    return spark.sql(TIMED_VALUE_HOURLY_SQL)


def export_timed_values(table: DataFrame, out_dir: str, inputs: list[str] | None = None) -> None:
    """Write the table as exactly one headerless CSV part file in a new folder.

    Refuses an output folder that overlaps an input path or the folder an input pattern starts from.  ``repartition(1)``
    keeps the upstream work parallel; only the final write is one task.  Timestamps are
    written with seconds and spaces are kept so the file reads back as written.
    """
    for path in inputs or []:
        a, b = (encoded_path(table.sparkSession, p) + "/" for p in (out_dir, fixed_folder(path)))
        if a.startswith(b) or b.startswith(a):
            raise ValueError(f"output folder {out_dir} overlaps input {path}")
    (
        table.repartition(1)
        .write.mode("errorifexists")
        .option("header", "false")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(out_dir)
    )


def timed_values_export(spark: SparkSession, path_or_glob: str, out_dir: str) -> DataFrame:
    """Read timed-value CSV files, add the parsed time stamp and its epoch
    seconds, export them as one CSV file to the new folder ``out_dir`` and print the average value.

    The returned frame holds the exported rows.
    """
    use_utc(spark)
    table = sheets.with_time_stamp(csv_folder(spark, path_or_glob, sheets.TIMED_VALUE_COLUMNS))
    table.createOrReplaceGlobalTempView(TIMED_VALUES_VIEW)
    export_timed_values(table, out_dir, inputs=[path_or_glob])
    print(f"average value: {spark.sql(TIMED_VALUE_AVERAGE_SQL).first()['avg_value']}")
    return table


def csv_drop_audit(spark: SparkSession, drops: dict[str, str]) -> DataFrame:
    """Per file of the CSV drops, its rows and those too short, too long or unreadable.

    ``drops`` says where the files of each kind (see ``sheets.DROP_KINDS``) lie, as a path or glob.
    """
    audits = [sheets.drop_audit(text_files(spark, path), kind).select(F.lit(kind).alias("source"), "*") for kind, path in drops.items()]
    return reduce(DataFrame.unionByName, audits)


def city_temp_csv_read(spark: SparkSession, root: str) -> DataFrame:
    """City-temperature drops typed as (city string, temperature int)."""
    return sheets.city_temps(read_table(spark, root, "city_temp_lines"))


def city_temp_csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """City-temperature lines whose temperature cannot be read."""
    return sheets.city_temp_rejects(read_table(spark, root, "city_temp_lines"))
