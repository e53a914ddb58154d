"""Streaming jobs over the wire feed.

The feed folder receives Parquet files of deliveries (line_id, received_at,
sender_id, value).  Copies of a delivery (same line_id) are dropped however
late they arrive; merges and last-value state are insensitive to copies and
skip that step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwave import session
from heatwave.operators import merges, readings
from heatwave.operators.windows import WATERMARK_DELAY, sliding_count
from heatwave.functions.text import pair_text
from heatwave.sources.tables import FEED_SCHEMA, stream_table
from heatwave.streaming.ledger import LEDGER_SCHEMA, extended, new_deliveries
from heatwave.streaming.sinks import KeyedTables, JdbcMerge, make_folder, read_batches, write_batch

# Processing-time trigger of the service's streams: one-second micro-batches.
ONE_SECOND = {"processingTime": "1 second"}
# The archive's: each batch adds a file for every city in it.
ONE_MINUTE = {"processingTime": "1 minute"}
# The archive's layout as read back by downstream jobs.  ``reading_city``
# keeps the exact city (an empty name and null share the null partition);
# ``batch_id`` and ``city`` are partition columns.
ARCHIVE_READ_SCHEMA = (
    "ts TIMESTAMP, temperature INT, line_id BIGINT, record_no INT, reading_city STRING, "
    "batch_id BIGINT, city STRING"
)
# Rows per archive file: a city with more rows in one micro-batch is split
# over several writers, so a hot city never serializes the batch.
ROWS_PER_FILE = 1 << 20


def feed_stream(spark: SparkSession, source_dir: str, name: str = "feed_lines", max_files: int | None = None,
                max_bytes: int | None = None) -> DataFrame:
    """Stream the deliveries dropped into ``source_dir``, so many files or bytes at most in a micro-batch."""
    return stream_table(spark, source_dir, name, FEED_SCHEMA, max_files, max_bytes)


def ledger_tables(spark: SparkSession, checkpoint: str, **others: DataFrame) -> KeyedTables:
    """The deliveries that a stream has taken, with what else it keeps, beside its other progress."""
    return KeyedTables(spark, f"{checkpoint}/taken", {"ledger": spark.createDataFrame([], LEDGER_SCHEMA), **others})


def _start(writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def archive_batch(recs: DataFrame, archive_dir: str, batch_id: int, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write one micro-batch of records under ``city=X/batch_id=N`` (a replay overwrites N).

    Rows per city are counted first (one small aggregate); each city gets
    ``ceil(rows / rows_per_file)`` writers, so only hot cities are split.
    """
    tasks = session.writers(recs.sparkSession)
    writers = F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).cast("long")
    counts = recs.groupBy(F.col("city").alias("count_city")).agg(writers.alias("writers"))
    salted = recs.join(counts, F.col("city").eqNullSafe(F.col("count_city")), "left")
    salt = F.pmod(F.xxhash64("line_id", "record_no"), F.col("writers"))
    out = salted.select(
        "ts", "temperature", "line_id", "record_no", F.col("city").alias("reading_city"), "city", salt.alias("salt")
    )
    write_batch(out.repartition(tasks, "city", "salt").drop("salt"), archive_dir, batch_id, partition_by=["city"],
                rows_per_file=rows_per_file)


def start_archive(stream: DataFrame, archive_dir: str, checkpoint: str, trigger: dict = ONE_MINUTE,
                  min_temperature: int | None = None, rows_per_file: int = ROWS_PER_FILE) -> StreamingQuery:
    """Archive parsed records to Parquet partitioned by city, append only.

    The raw value is dropped; records with a null city go to the partition
    for nulls.  Copies of a delivery are dropped however late they come (see
    ``heatwave.streaming.ledger``).  Each micro-batch is written by ``archive_batch`` before its
    deliveries are entered, so a replayed batch rewrites its own files and nothing is archived twice.
    ``min_temperature`` keeps only records strictly above it.
    """
    taken = ledger_tables(stream.sparkSession, checkpoint)

    def emit(batch: DataFrame, batch_id: int) -> None:
        ledger = taken.read(before=batch_id)["ledger"]
        recs = readings.explode_records(new_deliveries(batch, ledger), keep=()).drop("record")
        # Counted, written and entered: compute the batch once.
        recs.persist()
        kept = recs if min_temperature is None else recs.where(F.col("temperature") > min_temperature)
        if not kept.isEmpty():
            archive_batch(kept, archive_dir, batch_id, rows_per_file)
        taken.write(batch_id, {"ledger": extended(ledger, recs)})
        recs.unpersist()

    make_folder(stream.sparkSession, archive_dir)
    return _start(stream.writeStream.foreachBatch(emit), checkpoint, trigger)


def in_city(city: str) -> Column:
    """Rows of exactly this city, reading its partition alone; an empty name lies in the partition for nulls."""
    partition = F.col("city").isNull() if city == "" else F.col("city") == F.lit(city)
    return partition & (F.col("reading_city") == F.lit(city))


def city_folder(spark: SparkSession, archive_dir: str, city: str) -> str:
    """The folder of a city's partition."""
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{archive_dir.rstrip('/')}/{names.getPartitionPathString('city', city or None)}"


def read_archive(spark: SparkSession, archive_dir: str, city: str | None = None) -> DataFrame:
    """Archived records (ts, temperature, line_id, record_no, city).

    With ``city`` only that city's folder is listed and read.
    """
    if city is None:
        rows = read_batches(spark, archive_dir, ARCHIVE_READ_SCHEMA)
    else:
        rows = read_batches(spark, city_folder(spark, archive_dir, city), ARCHIVE_READ_SCHEMA, archive_dir).where(in_city(city))
    return rows.select("ts", "temperature", "line_id", "record_no", F.col("reading_city").alias("city"))


def start_running_count_by_ts(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict = ONE_SECOND,
                              show_rows: int = 20) -> StreamingQuery:
    """Running count of records per exact event time, no watermark.

    Each batch's changed counts are printed and stored under ``batch_id``;
    the latest row per ts is the current count.  Counts and the deliveries that they cover
    are committed together, so neither copies nor replays count twice.
    """
    taken = ledger_tables(stream.sparkSession, checkpoint, counts=stream.sparkSession.createDataFrame([], "ts TIMESTAMP, n BIGINT"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        before = taken.read(before=batch_id)
        recs = readings.explode_records(new_deliveries(batch, before["ledger"]), keep=()).select("line_id", "ts").persist()
        fresh = recs.select("ts", F.lit(1).cast("long").alias("n"), F.lit(True).alias("changed"))
        counts = before["counts"].withColumn("changed", F.lit(False)).unionByName(fresh).groupBy("ts").agg(
            F.sum("n").alias("n"), F.max("changed").alias("changed")).persist()
        rows = counts.where("changed").drop("changed")
        if show_rows:
            rows.show(show_rows, truncate=False)
        write_batch(rows, out_dir, batch_id)
        taken.write(batch_id, {"ledger": extended(before["ledger"], recs), "counts": counts.drop("changed")})
        counts.unpersist()
        recs.unpersist()

    return _start(stream.writeStream.foreachBatch(emit), checkpoint, trigger)


def start_last_value(stream: DataFrame, snapshot_dir: str, checkpoint: str, trigger: dict = ONE_SECOND,
                     show_rows: int = 51) -> StreamingQuery:
    """Last arrived temperature and timestamp per city, ignoring event time.

    The state is a streaming aggregate (``max_by`` arrival order), restored
    from the checkpoint after a stop; no state expires.  Each batch prints up
    to ``show_rows`` state rows and writes the whole state as
    ``(city,temperature)`` text lines under ``batch_id=N``.
    """
    valid = readings.valid_records(readings.explode_records(stream, keep=()))
    state = valid.groupBy("city").agg(
        F.max_by(F.struct("ts", "temperature"), F.struct("line_id", "record_no")).alias("last")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("city", F.col("last.ts").alias("ts"), F.col("last.temperature").alias("temperature"))
        rows.persist()
        if show_rows:
            rows.show(show_rows, truncate=False)
        write_batch(rows, f"{snapshot_dir}/state", batch_id)
        write_batch(rows.select(pair_text(F.col("city"), F.col("temperature")).alias("value")),
                    f"{snapshot_dir}/lines", batch_id, fmt="text")
        rows.unpersist()

    return _start(state.writeStream.outputMode("complete").foreachBatch(emit), checkpoint, trigger)


UPSERT, CASCADE, OVERWRITE = "upsert", "cascade", "overwrite"


def merge_batch(tables: dict[str, DataFrame], valid: DataFrame, mode: str,
                block_rows: int = merges.DEFAULT_BLOCK_ROWS, ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """New versions of the keyed tables after one batch of valid readings."""
    parent = tables["parent"]
    if mode == UPSERT:
        return {"parent": merges.upsert(parent, valid)}
    if mode == CASCADE:
        new_parent, new_child = merges.cascade(parent, tables["child"], valid, block_rows=block_rows, ids=ids)
        return {"parent": new_parent, "child": new_child}
    if mode == OVERWRITE:
        warm = merges.threshold_overwrite(parent, valid, block_rows=block_rows, ids=ids)
        # The overwrite table keeps rows of cities that cooled: merge with the previous one.
        kept = tables["warm"].join(warm.select("city"), "city", "left_anti")
        return {"parent": merges.upsert(parent, valid), "warm": kept.unionByName(warm)}
    raise ValueError(f"unknown merge mode {mode}")


def start_keyed_merge(stream: DataFrame, tables: KeyedTables, mode: str, checkpoint: str,
                      trigger: dict = ONE_SECOND, quarantine_dir: str | None = None,
                      jdbc: JdbcMerge | None = None) -> StreamingQuery:
    """Merge each micro-batch of readings into keyed tables, replay-safe.

    Invalid records are skipped and, with ``quarantine_dir``, stored with
    their reason.  Batch N always merges into the newest committed version
    before N, so replaying it rebuilds the same version; all tables of a
    version are committed together (and, with ``jdbc``, applied to the
    database in one transaction).
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        recs = readings.with_reason(readings.explode_records(batch, keep=()))
        # Only the quarantine needs the text.
        recs = recs.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
        # An upsert alone reads the records once, so nothing is kept for it.
        keep = bool(quarantine_dir) or mode != UPSERT
        if keep:
            recs.persist()
        if quarantine_dir:
            bad = recs.where(F.col("reason").isNotNull()).select("line_id", "record_no", "record", "reason")
            write_batch(bad.dropDuplicates(["line_id", "record_no"]), quarantine_dir, batch_id)
        valid = recs.where(F.col("reason").isNull())
        new = merge_batch(tables.read(before=batch_id), valid, mode, ids=batch.select("line_id"))
        tables.write(batch_id, new)
        if jdbc is not None:
            jdbc.apply(batch.sparkSession, tables.read(before=batch_id + 1))
        if keep:
            recs.unpersist()

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, trigger)


def start_window_count(archive_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict = ONE_SECOND,
                       delay: str = WATERMARK_DELAY, extra_keys: list[str] | None = None) -> StreamingQuery:
    """Watermarked sliding-window count (update mode) stored as a changelog.

    Rows behind the watermark whose windows have closed are dropped by Spark.
    """
    counts = sliding_count(archive_stream.withWatermark("ts", delay), extra_keys=extra_keys)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(emit), checkpoint, trigger)
