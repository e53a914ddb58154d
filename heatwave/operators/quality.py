"""Feed quality: replays, resends, per-sender validity, input rate, spelling variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from heatwave.functions import wire
from heatwave.operators import readings


def replayed_deliveries(feed: DataFrame) -> DataFrame:
    """line_ids delivered more than once (at-least-once copies)."""
    return feed.groupBy("line_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def resent_values(feed: DataFrame) -> DataFrame:
    """Values received under two or more distinct line_ids."""
    per_delivery = feed.select("value", "line_id").distinct()
    return (
        per_delivery.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .where(F.col("deliveries") >= 2)
    )


# Deliveries among the rows of ``explode_records(..., keep_empty=True)``.
IS_DELIVERY = "record_no is null or record_no = 1"


def sender_quality(feed: DataFrame) -> DataFrame:
    """Per sender: lines, records, valid records and invalid records by reason, in one pass."""
    unique = readings.deliveries(feed, ("line_id", "sender_id", "value"))
    recs = readings.with_reason(readings.explode_records(unique, keep=("sender_id",), keep_empty=True))
    exists = F.col("record_no").isNotNull()
    return recs.groupBy("sender_id").agg(
        F.count_if(F.expr(IS_DELIVERY)).alias("lines"),
        F.count("record_no").alias("records"),
        F.count_if(exists & F.col("reason").isNull()).alias("valid"),
        *[F.count_if(exists & (F.col("reason") == r)).alias(r) for r in wire.INVALID_REASONS],
    )


def arrival_rate(feed: DataFrame) -> DataFrame:
    """Delivered lines and records per second of arrival time, in one pass."""
    unique = readings.deliveries(feed, ("line_id", "received_at", "value"))
    recs = readings.explode_records(unique, keep=("received_at",), keep_empty=True)
    return recs.groupBy(F.date_trunc("second", "received_at").alias("second")).agg(
        F.count_if(F.expr(IS_DELIVERY)).alias("lines"), F.count("record_no").alias("records")
    )


@F.pandas_udf(StringType())
def city_key(city: pd.Series) -> pd.Series:
    """Spelling-insensitive key: Unicode NFC, surrounding white space removed, lower case."""
    return city.map(lambda c: None if c is None else unicodedata.normalize("NFC", c).strip().lower())


def spelling_variants(valid: DataFrame) -> DataFrame:
    """Raw city spellings that share a key with another spelling.

    Readings are counted per raw city first; the Python key function then
    runs once per distinct city, not once per reading.
    """
    per_city = valid.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_city.withColumn("city_key", city_key("city"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("city_key"))
    return keyed.withColumn("spellings", spellings).where(F.col("spellings") >= 2).select("city_key", "city", "n")


def city_key_summary(valid: DataFrame) -> DataFrame:
    """Temperature summary per spelling-insensitive city key.

    Readings are first reduced per raw city (partial aggregation, one row per
    spelling), the key is derived once per spelling, and the partial
    statistics are combined per key: counts and sums add, extremes take the
    extreme, the mean is sum over count.
    """
    per_city = valid.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("temperature").alias("lo"),
        F.max("temperature").alias("hi"),
        F.sum("temperature").alias("total"),
    )
    keyed = per_city.withColumn("city_key", city_key("city"))
    return keyed.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").cast("long").alias("n"),
        F.min("lo").alias("min_temperature"),
        F.max("hi").alias("max_temperature"),
        (F.sum("total") / F.sum("n")).cast("double").alias("avg_temperature"),
    )


# A reading printed on a 12-hour clock without AM/PM sits 12 hours off its
# arrival time; within this tolerance the shift is taken to be the clock's.
TWELVE_HOURS_S = 12 * 3600
CLOCK_TOLERANCE_S = 15 * 60
# Share of shifted readings above which a sender is reported as a 12-hour clock.
CLOCK_SHARE = 0.05


def twelve_hour_clock_senders(valid: DataFrame) -> DataFrame:
    """Per sender: valid readings, those 12 hours (within 15 minutes) off their
    arrival time in either direction, their share, and whether the sender
    evidently prints a 12-hour clock without AM/PM."""
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)
    shifted = F.abs(F.abs(lag) - F.lit(TWELVE_HOURS_S)) < F.lit(CLOCK_TOLERANCE_S)
    per_sender = valid.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(shifted).alias("shifted")
    )
    share = (F.col("shifted") / F.col("n")).cast("double")
    return per_sender.select(
        "sender_id", "n", "shifted", share.alias("share"), (share >= F.lit(CLOCK_SHARE)).alias("twelve_hour_clock")
    )


def twelve_hour_corrections(valid: DataFrame) -> DataFrame:
    """Readings of 12-hour-clock senders whose event time sits 12 hours off arrival,
    with the event time moved by 12 hours toward the arrival time.

    The per-sender flags are one row per sender; the join lets adaptive
    execution broadcast them when their measured size allows.
    """
    flagged = twelve_hour_clock_senders(valid).where("twelve_hour_clock").select("sender_id")
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)
    shifted = F.abs(F.abs(lag) - F.lit(TWELVE_HOURS_S)) < F.lit(CLOCK_TOLERANCE_S)
    twelve = F.make_interval(hours=F.lit(12))
    corrected = F.when(lag > 0, F.col("ts") + twelve).otherwise(F.col("ts") - twelve)
    return (
        valid.join(flagged, "sender_id", "left_semi")
        .where(shifted)
        .select("line_id", "record_no", "sender_id", "city", "ts", corrected.alias("corrected_ts"), "temperature")
    )
