"""Heat alerts: per city, each spell during which its current temperature stays above a limit.

A city's current temperature changes with every reading that the newer-wins table
accepts.  Accepted readings of a city have ever later times, so there is at most one a second,
and a spell is an unbroken run of them above the limit.  Between micro-batches the stream
keeps each city's last accepted reading and its open alert; closed alerts never change again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwave.operators import merges, readings
from heatwave.session import tasks_for
from heatwave.sources.tables import KEYED_TABLE_SCHEMA
from heatwave.streaming.sinks import KeyedTables, read_batches, write_batch

ALERT_SCHEMA = "city STRING, started_at TIMESTAMP, ended_at TIMESTAMP, n BIGINT, peak_temperature INT"
ALERT_COLUMNS = ["city", "started_at", "ended_at", "n", "peak_temperature"]


def numbered_spells(accepted: DataFrame, limit: int = merges.HOT_LIMIT) -> DataFrame:
    """``accepted`` readings with ``spell``, how many of their city's earlier ones don't pass ``limit``.

    A reading at the limit or below ends the spell before it, so both have the same number.  Cities are counted
    day by day, so that no task holds a city's whole history.  Later readings that follow another such reading
    neither belong to a spell nor end one, and are left out.
    """
    cold, day = F.col("temperature") <= limit, ["city", "_day"]
    rows = accepted.select("city", "ts", "temperature", F.date_trunc("day", "ts").alias("_day")).repartition(tasks_for(accepted), *day)
    in_order = Window.partitionBy(*day).orderBy("ts")
    earlier_days = Window.partitionBy("city").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*day).agg(F.count_if(cold).alias("_cold")).select(*day, F.coalesce(F.sum("_cold").over(earlier_days), F.lit(0)).alias("_before"))
    in_day = F.coalesce(F.sum(cold.cast("long")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.select("*", in_day.alias("_in_day"), F.lag(cold).over(in_order).alias("_after_cold")).join(days, day, "left")
    spells = placed.withColumn("spell", F.col("_before") + F.col("_in_day"))
    return spells.where(~cold | (F.col("spell") == 0) | ~F.coalesce("_after_cold", F.lit(False))).select("city", "ts", "temperature", "spell")


def continued_alerts(open_alerts: DataFrame, accepted: DataFrame, limit: int = merges.HOT_LIMIT) -> DataFrame:
    """Alerts after ``accepted`` readings (``city``, ``ts``, ``temperature``), with those open before them.

    An alert without ``ended_at`` still lasts.  Adds ``changed``, whether the readings opened,
    prolonged or ended it.
    """
    hot, spells = F.col("temperature") > limit, numbered_spells(accepted, limit)
    found = spells.groupBy("city", "spell").agg(
        F.min(F.when(hot, F.col("ts"))).alias("started_at"), F.min(F.when(~hot, F.col("ts"))).alias("ended_at"),
        F.count_if(hot).alias("n"), F.max(F.when(hot, F.col("temperature"))).alias("peak_temperature"), F.lit(True).alias("changed"))
    # An open alert goes on with the first spell.
    before = open_alerts.select("city", F.lit(0).cast("long").alias("spell"), *ALERT_COLUMNS[1:], F.lit(False).alias("changed"))
    return found.unionByName(before).groupBy("city", "spell").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n"),
        F.max("peak_temperature").alias("peak_temperature"), F.max("changed").alias("changed")).where("n > 0").drop("spell")


def alert_tables(spark: SparkSession, folder: str) -> KeyedTables:
    """What the stream keeps between batches: the city table and the open alerts, committed together."""
    return KeyedTables(spark, f"{folder}/state", {"parent": spark.createDataFrame([], KEYED_TABLE_SCHEMA),
                                                  "open": spark.createDataFrame([], ALERT_SCHEMA)})


def start_hot_alerts(stream: DataFrame, folder: str, checkpoint: str, trigger: dict, limit: int = merges.HOT_LIMIT,
                     show_rows: int = 20) -> StreamingQuery:
    """Follow the feed's deliveries and keep the alerts below ``folder``; each batch's new and changed ones are printed.

    A batch's closed alerts are stored under its number, then the state is committed.  A
    replayed batch starts from the state before it and replaces what it had stored.
    """
    tables = alert_tables(stream.sparkSession, folder)

    def emit(batch: DataFrame, batch_id: int) -> None:
        before = tables.read(before=batch_id)
        valid = readings.valid_records(readings.explode_records(batch, keep=())).drop("record").persist()
        accepted = merges.accepted_against(before["parent"], valid).persist()
        alerts = continued_alerts(before["open"], accepted, limit).persist()
        if show_rows:
            alerts.where("changed").select(*ALERT_COLUMNS).orderBy("city", "started_at").show(show_rows, truncate=False)
        write_batch(alerts.where("ended_at is not null").select(*ALERT_COLUMNS), f"{folder}/closed", batch_id)
        tables.write(batch_id, {"parent": merges.upsert(before["parent"], valid),
                                "open": alerts.where("ended_at is null").select(*ALERT_COLUMNS)})
        alerts.unpersist()
        accepted.unpersist()
        valid.unpersist()

    return stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts as of the last committed batch."""
    tables = alert_tables(spark, folder)
    versions = tables.committed_versions()
    closed = read_batches(spark, f"{folder}/closed", f"{ALERT_SCHEMA}, batch_id BIGINT")
    done = closed.where(F.col("batch_id") <= (versions[-1] if versions else -1)).select(*ALERT_COLUMNS)
    return done.unionByName(tables.read()["open"])
