"""Readings of a city along time: an even series, and how far other senders bear a hot reading out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.operators.merges import HOT_LIMIT

# Longest time between two measured minutes that is filled, and how near in time a witness is.
GAP_MINUTES, NEAR_SECONDS = 60, 30


def minute_series(valid: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Per city one mean temperature a minute; short gaps follow the straight line between their ends.

    Readings become one row per city and minute before a city's minutes are put in order.
    """
    measured = valid.groupBy("city", F.date_trunc("minute", "ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("temperature"))
    by_time = Window.partitionBy("city").orderBy("minute")
    ends = measured.withColumns({"next": F.lead("temperature").over(by_time), "away": F.expr(
        "(unix_seconds(lead(minute) over (partition by city order by minute)) - unix_seconds(minute)) div 60")})
    steps = F.when(F.col("away") <= gap_minutes, F.sequence(F.lit(0).cast("long"), F.col("away") - 1)).otherwise(F.array(F.lit(0).cast("long")))
    filled = ends.withColumn("step", F.explode(steps))
    value = F.when(F.col("step") == 0, F.col("temperature")).otherwise(
        F.col("temperature") + (F.col("next") - F.col("temperature")) * F.col("step") / F.col("away"))
    return filled.select("city", F.timestamp_seconds(F.unix_seconds("minute") + 60 * F.col("step")).alias("minute"),
                         F.when(F.col("step") == 0, F.col("n")).otherwise(0).alias("n"), F.round(value, 6).alias("temperature"))


def hot_witnesses(valid: DataFrame, limit: int = HOT_LIMIT, near_seconds: int = NEAR_SECONDS) -> DataFrame:
    """For each reading above ``limit``, the readings of other senders in its city at most ``near_seconds`` away, and the hot ones of them.

    Readings are counted per second and the counts summed over the time around it, once for the city and
    once for the sender itself; the difference is the witnesses.  So readings are never paired.
    """
    rows = valid.withColumns({"second": F.unix_seconds("ts"), "hot": F.col("temperature") > limit})

    def around(keys: list[str], name: str) -> DataFrame:
        near = Window.partitionBy(*keys).orderBy("second").rangeBetween(-near_seconds, near_seconds)
        counts = rows.groupBy(*keys, "second").agg(F.count(F.lit(1)).alias("n"), F.count_if("hot").alias("h"))
        return counts.select(*keys, "second", F.sum("n").over(near).alias(name), F.sum("h").over(near).alias(f"{name}_hot"))

    found = rows.where("hot").join(around(["city"], "every"), ["city", "second"]).join(
        around(["city", "sender_id"], "own"), ["city", "sender_id", "second"])
    return found.select("line_id", "record_no", "sender_id", "city", "ts", "temperature", (F.col("every") - F.col("own")).alias("witnesses"),
                        (F.col("every_hot") - F.col("own_hot")).alias("hot_witnesses"))
