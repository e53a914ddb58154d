"""Wire deliveries to readings: dedupe, split records, type and validate.

``records`` keeps every record with malformed fields as nulls (the permissive
reading); ``valid_records`` and ``invalid_records`` split them by the strict
checks.  Arrival order is ``(line_id, record_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.functions import wire
from heatwave.session import tasks_for


def deliveries(feed: DataFrame, columns: tuple[str, ...] = ("line_id", "value"), sized_by: DataFrame | None = None) -> DataFrame:
    """One row per line_id: rows sharing a line_id are copies of one delivery.

    Copies are identical rows and rare, so the rows are hash-partitioned by
    line_id first and deduplicated inside each partition: no map-side
    aggregation that would hash every row for almost no reduction.  ``sized_by``,
    a frame of about as many rows that is cheaper to count, tells how many tasks they need.
    """
    tasks = tasks_for(feed if sized_by is None else sized_by)
    return feed.select(*columns).repartition(tasks, "line_id").distinct()


def explode_records(feed: DataFrame, keep: tuple[str, ...] = ("sender_id", "received_at"),
                    keep_empty: bool = False) -> DataFrame:
    """One row per record of every delivered value, typed permissively.

    With ``keep_empty`` a delivery without records gives one row with a null ``record_no``.

    Output: line_id, record_no (1-based), record (text), ts, city, temperature,
    plus the ``keep`` columns of the delivery.

    The typed fields are produced by a one-row ``inline`` generator: a
    generator's output cannot be re-inlined into later filters, so each
    field is parsed once per record while the whole chain stays in one
    code-generated stage.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = feed.select("line_id", *keep, explode(wire.split_records(F.col("value"))).alias("pos", "record"))
    fielded = exploded.select("line_id", "pos", *keep, "record", F.split(F.col("record"), ",", -1).alias("f"))
    typed = fielded.select(
        "line_id", "pos", *keep, F.inline(F.array(wire.typed_record(F.col("record"), F.col("f"))))
    )
    return typed.select(
        "line_id",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        *keep,
        "record",
        "ts",
        "city",
        "temperature",
    )


def records(feed: DataFrame, keep: tuple[str, ...] = ("sender_id", "received_at")) -> DataFrame:
    """Records of each delivery once (copies under one line_id collapse)."""
    return explode_records(deliveries(feed, ("line_id", "value", *keep)), keep)


def with_reason(recs: DataFrame) -> DataFrame:
    return recs.withColumn("reason", wire.invalid_reason(F.col("ts"), F.col("city"), F.col("temperature")))


def valid_records(recs: DataFrame) -> DataFrame:
    """Records passing the strict checks: ts, non-empty city and temperature present."""
    return recs.where(wire.is_valid(F.col("ts"), F.col("city"), F.col("temperature")))


def invalid_records(recs: DataFrame) -> DataFrame:
    """Quarantine rows: every record failing a strict check, with the first reason."""
    return with_reason(recs).where(F.col("reason").isNotNull())


def parsed_wire_records(feed: DataFrame) -> DataFrame:
    """The permissive reading: line_id, record_no, ts, city, temperature."""
    return records(feed, keep=()).select("line_id", "record_no", "ts", "city", "temperature")


def validation_report(feed: DataFrame) -> DataFrame:
    """Invalid records with their text and the first failing check."""
    return invalid_records(records(feed, keep=())).select("line_id", "record_no", "record", "reason")


def recovered_records(feed: DataFrame) -> DataFrame:
    """Rejected records that can be read after all: the city was quoted or the temperature has decimals."""
    bad = invalid_records(records(feed, keep=())).select("line_id", "record_no", wire.quoted_fields(F.col("record")).alias("f"))
    read = bad.select("line_id", "record_no", wire.wire_timestamp(F.get("f", F.lit(0))).alias("ts"),
                      F.get("f", F.lit(1)).alias("city"), wire.decimal_number(F.get("f", F.lit(2))).alias("temperature"))
    return valid_records(read)
