"""Sensors that read oddly: senders off their neighbours, readings off their city's hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def event_hour() -> Column:
    return F.date_trunc("hour", "ts")


def sender_bias(valid: DataFrame) -> DataFrame:
    """Per sender, the mean difference of its readings to other senders' in the same city and hour.

    Readings are reduced to counts and sums per city, hour and sender first, so
    a city with very many readings costs one row per sender and hour.  The
    peers' mean is what the cell's totals leave without the sender's own share.
    Readings without peers are skipped.
    """
    own = valid.groupBy("city", event_hour().alias("hour"), "sender_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")
    )
    cell = Window.partitionBy("city", "hour")
    both = own.withColumn("peers", F.sum("n").over(cell) - F.col("n")).withColumn(
        "peer_total", F.sum("total").over(cell) - F.col("total")
    )
    difference = F.col("total") - F.col("n") * F.col("peer_total") / F.col("peers")
    return both.where("peers > 0").groupBy("sender_id").agg(
        F.sum("n").alias("n"), F.round(F.sum(difference) / F.sum("n"), 6).alias("mean_difference")
    )


def temperature_outliers(valid: DataFrame, deviations: int = 3) -> DataFrame:
    """Readings more than ``deviations`` standard deviations off the mean of their city and hour.

    The comparison is made on whole numbers (squared, times the square of the
    count), so rounding never decides.  Only cities and hours whose lowest or highest
    reading is an outlier go into the join with the readings.
    """
    t = F.col("temperature").cast("decimal(38,0)")
    cells = valid.groupBy("city", event_hour().alias("hour")).agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"),
        F.sum(t).alias("total"),
        F.sum(F.col("temperature").cast("long") * F.col("temperature").cast("decimal(20,0)")).alias("squares"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
    )
    cells = cells.withColumn("spread", F.expr("n * squares - total * total"))

    def outlier(temperature: str) -> Column:
        off = F.expr(f"n * cast({temperature} as decimal(38,0)) - total")
        return off * off > F.lit(deviations * deviations).cast("decimal(38,0)") * F.col("spread")

    cells = cells.where(outlier("lowest") | outlier("highest")).select(
        "city", "hour", "n", "total", "spread",
        (F.col("total").cast("double") / F.col("n").cast("double")).alias("mean_temperature"),
        (F.sqrt(F.col("spread").cast("double")) / F.col("n").cast("double")).alias("sd_temperature"),
    )
    return valid.withColumn("hour", event_hour()).join(cells, ["city", "hour"]).where(outlier("temperature")).select(
        "line_id", "record_no", "sender_id", "city", "ts", "temperature", "mean_temperature", "sd_temperature"
    )
