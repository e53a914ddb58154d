"""The wire feed as plain text files, whose lines carry no arrival number.

Lines are numbered where they are read: files follow each other by time and name, and
lines by their place in the file.  Large files are read in splits, so a line's number is what the
splits before its own hold, plus its place there; nothing is sorted.  The count goes on from
batch to batch, so the keyed tables come out as if lines had been numbered on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwave.functions import wire
from heatwave.operators import merges, readings
from heatwave.sources.files import relative_name
from heatwave.sources.tables import BYTES_PER_TRIGGER, KEYED_TABLE_SCHEMA
from heatwave.streaming.sinks import KeyedTables, write_batch

SOURCE_SCHEMA = "city STRING, date TIMESTAMP, file_name STRING, line_no BIGINT"
# What tells the splits of a batch apart, in the order in which their lines are numbered.
SPLIT_KEYS = ["file_time", "file_name", "split"]


def stream_text_feed(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream the lines of files that land below ``folder``, with the file and split that each comes from."""
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    rows = spark.readStream.option("recursiveFileLookup", "true").option(*map(str, limit)).text(folder)
    return rows.select(F.col("_metadata.file_modification_time").alias("file_time"), relative_name(spark, folder).alias("file_name"),
                       F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("record"))


def typed_lines(batch: DataFrame) -> DataFrame:
    """Each line as one record, typed permissively, with the first failing check as ``reason`` and its ``place`` among the lines read.

    ``batch`` must come straight from the files, so that lines of a split still follow each other.
    """
    rows = batch.withColumn("place", F.monotonically_increasing_id())
    fields = F.split(F.col("record"), ",", -1)
    typed = rows.select(*SPLIT_KEYS, "place", F.inline(F.array(wire.typed_record(F.col("record"), fields))))
    return readings.with_reason(typed)


def file_splits(lines: DataFrame) -> DataFrame:
    """One row for each split that ``lines`` were read in: its number ``source``, the place of its first line, how many
    lines it has, and how many the splits before it have, in its file and in all files."""
    splits = lines.groupBy(*SPLIT_KEYS).agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("lines"))
    # The limit of a micro-batch bounds the splits.
    in_order = Window.orderBy(*SPLIT_KEYS)
    in_file = Window.partitionBy(*SPLIT_KEYS[:2]).orderBy("split")
    before = lambda window: F.coalesce(F.sum("lines").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return splits.select("*", F.row_number().over(in_order).alias("source"), before(in_order).alias("before"), before(in_file).alias("before_in_file"))


def numbered_lines(lines: DataFrame, splits: DataFrame, taken: int = 0) -> DataFrame:
    """Adds ``line_no``, a line's place in its file, and ``line_id``, its number after ``taken`` earlier lines; both from 1."""
    in_split = F.col("place") - F.col("first_place") + 1
    return lines.join(F.broadcast(splits), SPLIT_KEYS).select(
        (F.lit(taken) + F.col("before") + in_split).alias("line_id"), F.lit(1).alias("record_no"), "file_name", "source",
        (F.col("before_in_file") + in_split).alias("line_no"), "record", "ts", "city", "temperature", "reason")


def text_feed_tables(spark: SparkSession, root: str, parent: DataFrame, child: DataFrame) -> KeyedTables:
    """The city and hot tables, where their readings came from, and how many lines were taken; committed together."""
    return KeyedTables(spark, root, {"parent": parent, "child": child, "sources": spark.createDataFrame([], SOURCE_SCHEMA),
                                     "progress": spark.createDataFrame([], "lines BIGINT")})


def start_text_feed_merge(stream: DataFrame, tables: KeyedTables, checkpoint: str, trigger: dict, quarantine_dir: str) -> StreamingQuery:
    """Merge the lines of ``stream_text_feed`` into the city table and its hot table; invalid ones are kept with their reason."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, tables.read(before=batch_id)
        taken = before["progress"].agg(F.max("lines")).first()[0] or 0
        # Files are read and lines are typed once; numbers are added from the small table of splits.
        typed = typed_lines(batch).persist()
        splits = file_splits(typed).persist()
        lines = taken + (splits.agg(F.sum("lines")).first()[0] or 0)
        recs = numbered_lines(typed, splits, taken)
        write_batch(recs.where("reason is not null").select("file_name", "line_no", "record", "reason"), quarantine_dir, batch_id)
        accepted = merges.accepted_against(before["parent"], recs.where("reason is null"), ids=recs.select("line_id"),
                                           payload=("source", "line_no")).persist()
        parent, child = (table.persist() for table in merges.cascade(before["parent"], before["child"], accepted, accepted=accepted))
        # A city's accepted readings differ in time, so city and time say which line a stored row came from.
        found = accepted.join(F.broadcast(splits.select("source", "file_name")), "source")
        sources = before["sources"].unionByName(found.select("city", F.col("ts").alias("date"), "file_name", "line_no"))
        stored = parent.select("city", "date").unionByName(child.select("city", "date")).distinct()
        tables.write(batch_id, {"parent": parent, "child": child, "sources": sources.join(stored, ["city", "date"], "left_semi"),
                                "progress": spark.createDataFrame([(lines,)], "lines BIGINT")})
        for frame in (child, parent, accepted, splits, typed):
            frame.unpersist()

    return stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stored_readings(tables: KeyedTables) -> DataFrame:
    """Rows of both tables with the file and line of their reading; null for those stored from the start."""
    now = tables.read()
    columns = KEYED_TABLE_SCHEMA.replace(",", "").split()[::2]
    both = now["parent"].select(F.lit("parent").alias("target"), *columns).unionByName(
        now["child"].select(F.lit("child").alias("target"), *columns))
    return both.join(now["sources"], ["city", "date"], "left").select("target", *columns, "file_name", "line_no")
