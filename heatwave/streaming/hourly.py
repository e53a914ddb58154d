"""Hourly temperature reports: published once when the hour closes, corrected when late readings arrive.

The feed's own arrival times are the clock, so a replayed or delayed stream publishes the
same reports.  A reading is on time if it was received before its hour closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatwave.operators import readings
from heatwave.streaming.feed import ledger_tables
from heatwave.streaming.ledger import extended, new_deliveries
from heatwave.streaming.sinks import KeyedTables, write_batch

# An hour stays open so long after its end.
GRACE_SECONDS = 5
SUMS_SCHEMA = "city STRING, hour TIMESTAMP, n_on_time BIGINT, sum_on_time BIGINT, n_late BIGINT, sum_late BIGINT"


def hour_sums(valid: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Per city and hour, counts and sums of on-time and late readings; they add up over batches."""
    hour = F.date_trunc("hour", "ts")
    on_time = F.unix_micros("received_at") < F.unix_micros(hour) + (3600 + grace_seconds) * 1_000_000
    amount = F.col("temperature").cast("long")
    total = lambda which, value: F.coalesce(F.sum(F.when(which, value)), F.lit(0)).cast("long")
    return valid.groupBy("city", hour.alias("hour")).agg(
        total(on_time, F.lit(1)).alias("n_on_time"), total(on_time, amount).alias("sum_on_time"),
        total(~on_time, F.lit(1)).alias("n_late"), total(~on_time, amount).alias("sum_late"))


def reports(sums: DataFrame) -> DataFrame:
    return sums.select("city", "hour", "n_on_time", F.try_divide("sum_on_time", "n_on_time").alias("avg_on_time"), "n_late",
                       ((F.col("sum_on_time") + F.col("sum_late")) / (F.col("n_on_time") + F.col("n_late"))).alias("avg_temperature"))


def report_tables(spark: SparkSession, checkpoint: str) -> KeyedTables:
    return ledger_tables(spark, checkpoint, sums=spark.createDataFrame([], SUMS_SCHEMA), clock=spark.createDataFrame([], "now TIMESTAMP"))


def start_hourly_reports(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict, grace_seconds: int = GRACE_SECONDS) -> StreamingQuery:
    """Publish reports to ``out_dir``: a row when an hour has closed, and another (``corrected``) when a late reading changes it.

    Sums, the feed's clock and the deliveries that they cover are committed together after a
    batch's reports are stored under its number, so a restart or replay repeats none.
    """
    tables = report_tables(stream.sparkSession, checkpoint)

    def emit(batch: DataFrame, batch_id: int) -> None:
        before = tables.read(before=batch_id)
        fresh = readings.explode_records(new_deliveries(batch, before["ledger"]), keep=("received_at",)).drop("record").persist()
        then, now = before["clock"].agg(F.max("now")).first()[0], fresh.agg(F.max("received_at")).first()[0]
        now = max(filter(None, (then, now)), default=None)
        changes = hour_sums(readings.valid_records(fresh), grace_seconds).withColumn("changed", F.lit(True))
        numbers = [c for c in changes.columns if c.startswith(("n_", "sum_"))]
        sums = before["sums"].withColumn("changed", F.lit(False)).unionByName(changes).groupBy("city", "hour").agg(
            *[F.sum(c).alias(c) for c in numbers], F.max("changed").alias("changed")).persist()
        closes = F.col("hour") + F.make_interval(secs=F.lit(3600 + grace_seconds))
        published = F.lit(False) if then is None else closes <= F.lit(then)
        due = sums.withColumn("corrected", published).where((closes <= F.lit(now)) & (~published | F.col("changed")))
        write_batch(reports(due).join(due.select("city", "hour", "corrected"), ["city", "hour"]), out_dir, batch_id)
        clock = batch.sparkSession.createDataFrame([(now,)], "now TIMESTAMP")
        tables.write(batch_id, {"ledger": extended(before["ledger"], fresh), "sums": sums.drop("changed"), "clock": clock})
        sums.unpersist()
        fresh.unpersist()

    return stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint).trigger(**trigger).start()
