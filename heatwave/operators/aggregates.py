"""Per-city and per-sender summaries of valid readings.

All are single ``groupBy`` aggregates with partial (map-side) aggregation,
so a city holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.operators.merges import HOT_LIMIT, WARM_LIMIT


def _temperature_stats() -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").cast("double").alias("avg_temperature"),
    ]


def city_summary(valid: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean temperature per city."""
    return valid.groupBy("city").agg(*_temperature_stats())


def city_hourly(valid: DataFrame) -> DataFrame:
    """The same statistics per city and event hour (late readings in their own hour)."""
    return valid.groupBy("city", F.date_trunc("hour", "ts").alias("hour")).agg(*_temperature_stats())


def city_hot_share(valid: DataFrame, warm: int = WARM_LIMIT, hot: int = HOT_LIMIT) -> DataFrame:
    """Readings per city and how many are strictly above each threshold."""
    return valid.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("temperature") > warm).alias("above_35"),
        F.count_if(F.col("temperature") > hot).alias("above_40"),
    )


def city_daily_extremes(valid: DataFrame) -> DataFrame:
    """Per city and UTC day: the highest temperature and the earliest time it was read."""
    return valid.groupBy("city", F.to_date("ts").alias("day")).agg(
        F.max("temperature").alias("max_temperature"),
        F.min_by("ts", F.struct((-F.col("temperature")).alias("t"), F.col("ts"))).alias("first_at"),
    )


def lag_seconds(received_at: str = "received_at", ts: str = "ts"):
    """Arrival minus event time in seconds; negative when the event time is ahead."""
    return (F.unix_micros(F.col(received_at)) - F.unix_micros(F.col(ts))) / F.lit(1_000_000.0)


def arrival_lag_by_sender(valid: DataFrame) -> DataFrame:
    """Per sender: number of readings and min/mean/max arrival lag in seconds."""
    lag = valid.select("sender_id", lag_seconds().alias("lag"))
    return lag.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag").alias("min_lag_s"),
        F.avg("lag").alias("avg_lag_s"),
        F.max("lag").alias("max_lag_s"),
    )
