"""Event times against the feed's front: which sender's clock runs ahead, and what a watermark would cost.

The front at a reading is the greatest event time that arrived before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.operators.merges import DEFAULT_BLOCK_ROWS, prior_newest

# A reading so far ahead of its own arrival says nothing about the others' clocks.
FAR_AHEAD_S = 3600


def with_front(valid: DataFrame, far_ahead_s: int | None = None, block_rows: int = DEFAULT_BLOCK_ROWS,
               ids: DataFrame | None = None) -> DataFrame:
    """``valid`` records (with ``received_at``) and the ``front`` at each, null where nothing came before.

    With ``far_ahead_s``, readings more than that ahead of their arrival don't move the front.
    """
    moves = F.col("ts") if far_ahead_s is None else F.when(
        F.unix_micros("ts") - F.unix_micros("received_at") <= far_ahead_s * 1_000_000, F.col("ts"))
    rows = valid.select("line_id", "record_no", "sender_id", "temperature", F.col("ts").alias("own_ts"), moves.alias("ts"))
    scanned = prior_newest(rows, [], block_rows, ids)
    return scanned.select("line_id", "record_no", "sender_id", F.col("own_ts").alias("ts"), F.col("prior.ts").alias("front"))


def sender_clock_offsets(valid: DataFrame, far_ahead_s: int = FAR_AHEAD_S, block_rows: int = DEFAULT_BLOCK_ROWS,
                         ids: DataFrame | None = None) -> DataFrame:
    """Per sender the exact median of its readings' offset from the front, in seconds; negative when behind.

    Readings are counted per sender and offset, and the median is found by rank among these
    counts, so no task sorts the readings of a sender, however many it sent.
    """
    fronts = with_front(valid, far_ahead_s, block_rows, ids).where("front is not null")
    offset = F.unix_seconds("ts") - F.unix_seconds("front")
    counts = fronts.groupBy("sender_id", offset.alias("offset")).agg(F.count(F.lit(1)).alias("same"))
    whole = Window.partitionBy("sender_id")
    up_to = F.sum("same").over(whole.orderBy("offset").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("n", F.sum("same").over(whole)).withColumn("up_to", up_to)
    # The middle rank, or the two middle ones, counted from 1.
    holds = lambda rank: (F.col("up_to") >= rank) & (F.col("up_to") - F.col("same") < rank)
    low, high = F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")
    return ranked.groupBy("sender_id").agg(
        F.max("n").alias("n"),
        ((F.max(F.when(holds(low), F.col("offset"))) + F.max(F.when(holds(high), F.col("offset")))) / 2).cast("double").alias("median_offset_s"))


def watermark_delays(valid: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, ids: DataFrame | None = None) -> DataFrame:
    """Per distinct lateness, in seconds: how many readings have it, and how many a watermark of that delay would lose.

    The last step sorts one row for each second of lateness that occurs, not the readings.
    """
    late = F.greatest(F.lit(0).cast("long"), F.coalesce(F.unix_seconds("front") - F.unix_seconds("ts"), F.lit(0).cast("long")))
    counts = with_front(valid, None, block_rows, ids).groupBy(late.alias("delay_s")).agg(F.count(F.lit(1)).alias("n"))
    later = Window.orderBy(F.desc("delay_s")).rowsBetween(Window.unboundedPreceding, -1)
    lost = counts.withColumn("lost", F.coalesce(F.sum("n").over(later), F.lit(0).cast("long")))
    total = F.sum("n").over(Window.orderBy("delay_s").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return lost.select("delay_s", "n", "lost", (F.col("lost") / total).cast("double").alias("lost_share"))
