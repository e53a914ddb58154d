"""Batch and streaming readers for a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` per table.  The service's tables:

* ``feed_lines``        raw wire deliveries (line_id, received_at, sender_id, value)
* ``archived_readings`` typed archive rows (batch_id, ts, city, temperature)
* ``city_temp_lines``, ``timed_value_lines``, ``grade_lines``, ``text_lines``
  lines of dropped files (line_id, file_name, line_no, line)
* ``parent_temps``, ``hot_temps`` keyed tables at start (city, date, temperature)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, sender_id INT, value STRING"
ARCHIVE_SCHEMA = "batch_id BIGINT, ts TIMESTAMP, city STRING, temperature INT"
DROP_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line STRING"
KEYED_TABLE_SCHEMA = "city STRING, date TIMESTAMP, temperature INT"

# Most bytes of files that a micro-batch takes by default; a single larger file is taken whole.
BYTES_PER_TRIGGER = 16 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table of the folder."""
    return spark.read.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the table ``<name>.parquet``: one file, or a folder whose new files later triggers pick up.

    A micro-batch takes so many files, or so many bytes (``BYTES_PER_TRIGGER`` if neither is
    given), so a backlog runs as several.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger or BYTES_PER_TRIGGER))
    # A pattern that only this name matches: a plain path would have to be a folder.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
