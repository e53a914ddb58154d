"""Newer-wins merges of readings into keyed tables, and the hot-reading cascade.

Rules (key = city, compared as exact strings):

* A reading replaces the stored row of its key only when its event time is
  **strictly** later; on equal times the first arrival, or the stored row,
  wins.  A stored row with a null date is never replaced.
* A reading is *accepted* when its time is strictly later than the stored
  date and than every earlier reading of its key.
* The hot (child) table is sticky: it takes accepted hot readings and is
  never cleaned when a city cools down.

The final tables are order-insensitive aggregates (``max_by`` on a rank
struct), so Spark computes them with partial aggregation and no key ever
lands whole in one task.  Acceptance depends on arrival order; it is computed
by ``prior_newest``, a two-level prefix scan over blocks of arrival numbers,
so a hot key is spread over many tasks instead of one window partition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwave.session import tasks_for

# Most records per scan block.  A block is the unit one task sorts, so it
# bounds the work of a hot key; the per-block summary table stays small.
DEFAULT_BLOCK_ROWS = 1 << 20
# Inputs are cut into about this many blocks per task of the shuffle, so the
# scan uses every core and no task gets many more records than others.
BLOCKS_PER_TASK = 4
MIN_BLOCK_ROWS = 1024
# Parts of the ids whose density is compared to size the blocks.
DENSITY_PARTS = 64

HOT_LIMIT = 40
WARM_LIMIT = 35


def newest_rank(ts: Column, line_id: Column, record_no: Column, temperature: Column) -> Column:
    """Order under which the maximum is the newer-wins winner.

    Greatest ts first; among equal ts the earliest arrival.  The temperature
    rides along so the winner's value is read from the same struct.
    """
    return F.struct(
        ts.alias("ts"),
        (-line_id).alias("neg_line_id"),
        (-record_no).alias("neg_record_no"),
        temperature.alias("temperature"),
    )


def block_span(ids: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Width of the line_id ranges, so that none holds many more than ``block_rows`` lines.

    The densest of ``DENSITY_PARTS`` equally full parts of the ids sets the
    width, so far outliers and wide gaps make no block larger.

    ``ids`` needs only a ``line_id`` column (the raw feed is enough, so the
    sizing job reads one column and parses nothing).  Blocks hold fewer than
    ``block_rows`` where every task can have several, but never fewer than
    ``MIN_BLOCK_ROWS`` records.
    """
    shares = [i / DENSITY_PARTS for i in range(DENSITY_PARTS + 1)]
    stats = ids.agg(F.percentile_approx("line_id", shares).alias("cuts"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or not stats["n"]:
        return 1
    spread = math.ceil(stats["n"] / (tasks_for(ids) * BLOCKS_PER_TASK))
    rows = min(block_rows, max(MIN_BLOCK_ROWS, spread))
    narrowest = min(high - low for low, high in zip(stats["cuts"], stats["cuts"][1:]))
    # Line ids are whole numbers, so a range as wide as ``rows`` never holds more lines.
    return max(rows, math.ceil(narrowest * DENSITY_PARTS * rows / stats["n"]))


def prior_newest(
    recs: DataFrame,
    keys: list[str],
    block_rows: int = DEFAULT_BLOCK_ROWS,
    ids: DataFrame | None = None,
) -> DataFrame:
    """For every record, the newer-wins winner among *earlier* records of its key.

    ``recs`` holds valid records (line_id, record_no, ts, temperature, keys and
    any payload columns).  Copies of one record (same line_id and record_no)
    count once.  Adds ``prior``: struct(ts, neg_line_id, neg_record_no,
    temperature) or null for the first record of a key.  With ``keys=[]`` the
    scan runs over all records in arrival order.  ``ids`` (a frame with
    ``line_id``) sizes the blocks cheaply; it defaults to ``recs``.

    Plan: blocks are consecutive line_id ranges.  One shuffle on
    (keys, block), over as many tasks as the records need; a running max inside each block; the per-(key, block)
    maxima are aggregated from the same partitioning, and their exclusive
    prefix max over earlier blocks (a small table, broadcast when its
    measured size allows) is joined back on (keys, block).
    """
    part = [*keys, "block"]
    ids = recs if ids is None else ids
    span = block_span(ids, block_rows)
    blocked = recs.withColumn("block", F.floor(F.col("line_id") / F.lit(span)).cast("long"))
    # Copies share (keys, block), so the distinct runs inside the partitioning.
    unique = blocked.repartition(tasks_for(ids), *part).distinct()
    rank = newest_rank(F.col("ts"), F.col("line_id"), F.col("record_no"), F.col("temperature"))
    in_block = Window.partitionBy(*part).orderBy("line_id", "record_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = unique.withColumn("rank", rank).withColumn("prior_in_block", F.max("rank").over(in_block))

    block_best = scanned.groupBy(*part).agg(F.max("rank").alias("block_best"))
    earlier_blocks = (
        Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_best.select(*part, F.max("block_best").over(earlier_blocks).alias("carried"))

    return (
        scanned.join(carried, on=part, how="left")
        .withColumn("prior", F.greatest(F.col("prior_in_block"), F.col("carried")))
        .drop("prior_in_block", "carried", "rank", "block")
    )


def _scan_input(valid: DataFrame, payload: tuple[str, ...] = ()) -> DataFrame:
    return valid.select("line_id", "record_no", "city", "ts", "temperature", *payload)


def accepted_readings(valid: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, ids: DataFrame | None = None) -> DataFrame:
    """Readings a newer-wins upsert into an empty table accepts."""
    scanned = prior_newest(_scan_input(valid), ["city"], block_rows, ids)
    return scanned.where(F.col("prior").isNull() | (F.col("ts") > F.col("prior.ts"))).select(
        "line_id", "record_no", "city", "ts", "temperature"
    )


def rejected_readings(valid: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, ids: DataFrame | None = None) -> DataFrame:
    """Readings an upsert into an empty table rejects: a tie or an older time."""
    scanned = prior_newest(_scan_input(valid), ["city"], block_rows, ids)
    return scanned.where(F.col("prior").isNotNull() & (F.col("ts") <= F.col("prior.ts"))).select(
        "line_id",
        "record_no",
        "city",
        "ts",
        "temperature",
        F.col("prior.ts").alias("prior_ts"),
        F.when(F.col("ts") == F.col("prior.ts"), F.lit("tie")).otherwise(F.lit("older")).alias("reason"),
    )


def change_log(valid: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, ids: DataFrame | None = None) -> DataFrame:
    """Each accepted reading with the row it replaced.

    The previous accepted reading of a key is exactly the newer-wins winner of
    all earlier readings, which ``prior_newest`` already carries.
    """
    scanned = prior_newest(_scan_input(valid), ["city"], block_rows, ids)
    accepted = scanned.where(F.col("prior").isNull() | (F.col("ts") > F.col("prior.ts")))
    return accepted.select(
        "line_id",
        "record_no",
        "city",
        F.col("ts").alias("date"),
        "temperature",
        F.col("prior.ts").alias("prev_date"),
        F.col("prior.temperature").alias("prev_temperature"),
        F.when(F.col("prior").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
    )


def late_readings(
    valid: DataFrame, delay_seconds: int = 5, block_rows: int = DEFAULT_BLOCK_ROWS, ids: DataFrame | None = None
) -> DataFrame:
    """Readings more than ``delay_seconds`` behind the newest event time seen before them.

    The mark is the greatest ts of all earlier valid readings (any city) minus
    the delay; the scan runs over every reading in arrival order.
    """
    scanned = prior_newest(_scan_input(valid), [], block_rows, ids)
    mark = F.col("prior.ts") - F.make_interval(secs=F.lit(delay_seconds))
    return (
        scanned.withColumn("mark", mark)
        .where(F.col("mark").isNotNull() & (F.col("ts") < F.col("mark")))
        .select("line_id", "record_no", "city", "ts", "mark")
    )


def newer_wins(valid: DataFrame, key: str = "city") -> DataFrame:
    """Newer-wins merge of readings into an empty table: one row per key.

    Copies and replays do not change a maximum, so no dedupe is needed and
    the aggregate runs partially before the shuffle.
    """
    rank = newest_rank(F.col("ts"), F.col("line_id"), F.col("record_no"), F.col("temperature"))
    best = valid.groupBy(key).agg(F.max(rank).alias("best"))
    return best.select(key, F.col("best.ts").alias("date"), F.col("best.temperature").alias("temperature"))


def _stored_candidates(stored: DataFrame, priority: int) -> DataFrame:
    return stored.select(
        "city",
        F.col("date"),
        "temperature",
        F.lit(priority).alias("priority"),
        F.lit(0).cast("long").alias("neg_line_id"),
        F.lit(0).alias("neg_record_no"),
    )


def _reading_candidates(recs: DataFrame, priority: int = 0) -> DataFrame:
    return recs.select(
        "city",
        F.col("ts").alias("date"),
        "temperature",
        F.lit(priority).alias("priority"),
        (-F.col("line_id")).alias("neg_line_id"),
        (-F.col("record_no")).alias("neg_record_no"),
    )


def _pick(cands: DataFrame, rank: Column) -> DataFrame:
    best = cands.groupBy("city").agg(F.max_by(F.struct("date", "temperature"), rank).alias("row"))
    return best.select("city", F.col("row.date").alias("date"), F.col("row.temperature").alias("temperature"))


def upsert(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Final keyed table after merging ``valid`` readings into ``stored`` rows.

    The stored row wins ties; a stored row with a null date is never replaced.
    """
    cands = _stored_candidates(stored, 1).unionByName(_reading_candidates(valid, 0))
    blocked = (F.col("priority") == 1) & F.col("date").isNull()
    rank = F.struct(blocked, F.col("date"), F.col("priority"), F.col("neg_line_id"), F.col("neg_record_no"))
    return _pick(cands, rank)


def accepted_against(
    stored: DataFrame, valid: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, ids: DataFrame | None = None, payload: tuple[str, ...] = ()
) -> DataFrame:
    """Readings accepted by an upsert into ``stored``, with their ``payload`` columns: newer than the stored date
    and than every earlier reading of the key.  The stored table holds one row
    per key; it is joined on the key, so Spark broadcasts it only when its
    measured size allows."""
    scanned = prior_newest(_scan_input(valid, payload), ["city"], block_rows, ids)
    stored_dates = stored.select("city", F.col("date").alias("stored_date"), F.lit(True).alias("stored"))
    joined = scanned.join(stored_dates, on="city", how="left")
    beats_stored = F.col("stored").isNull() | (
        F.col("stored_date").isNotNull() & (F.col("ts") > F.col("stored_date"))
    )
    beats_prior = F.col("prior").isNull() | (F.col("ts") > F.col("prior.ts"))
    return joined.where(beats_stored & beats_prior).select("line_id", "record_no", "city", "ts", "temperature", *payload)


def hot_child(accepted: DataFrame, limit: int = HOT_LIMIT) -> DataFrame:
    """Sticky child of a cascade started empty: newest accepted reading above ``limit``."""
    hot = accepted.where(F.col("temperature") > limit)
    return _pick(_reading_candidates(hot), F.struct("date", "neg_line_id", "neg_record_no"))


def cascade(
    parent: DataFrame,
    child: DataFrame,
    valid: DataFrame,
    limit: int = HOT_LIMIT,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    ids: DataFrame | None = None,
    accepted: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert readings into ``parent`` and cascade accepted hot readings into ``child``.

    Child candidates are the stored child row, the stored parent rows above
    ``limit`` and the accepted readings above ``limit``; the greatest date
    wins, ties going to the stored child, then the stored parent, then the
    earliest arrival.  A city that cools keeps its child row.

    A caller that has the readings ``accepted_against`` the parent gives them as
    ``accepted``, so that they are not searched for again; they are then enough as ``valid`` too.
    """
    if accepted is None:
        accepted = accepted_against(parent, valid, block_rows, ids)
    new_parent = upsert(parent, valid)
    cands = (
        _stored_candidates(child, 2)
        .unionByName(_stored_candidates(parent.where(F.col("temperature") > limit), 1))
        .unionByName(_reading_candidates(accepted.where(F.col("temperature") > limit), 0))
    )
    new_child = _pick(cands, F.struct("date", "priority", "neg_line_id", "neg_record_no"))
    return new_parent, new_child


def threshold_overwrite(
    parent: DataFrame,
    valid: DataFrame,
    limit: int = WARM_LIMIT,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Overwrite table of the variant cascade, started empty.

    Per city: its last accepted reading above ``limit``; if none, its stored
    parent row when that is above ``limit``.  Rows stay when a city cools.
    """
    accepted = accepted_against(parent, valid, block_rows, ids)
    cands = _stored_candidates(parent.where(F.col("temperature") > limit), 0).unionByName(
        _reading_candidates(accepted.where(F.col("temperature") > limit), 1)
    )
    return _pick(cands, F.struct("priority", "date", "neg_line_id", "neg_record_no"))
