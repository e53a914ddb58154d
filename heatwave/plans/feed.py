"""Queries over the raw wire feed (``feed_lines``) and the keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.functions import wire
from heatwave.operators import aggregates, calibration, clocks, merges, quality, readings, reconciliation, series, sketches
from heatwave.plans.archive import write_city_partitioned
from heatwave.session import new_work_dir, use_utc
from heatwave.sources.tables import read_table


def feed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "feed_lines")


def valid_deliveries(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` of valid records, each delivery once (a text resent under a new line_id counts again).

    Records are parsed and checked where they are read, so only the typed
    columns a query needs are shuffled, never the delivered text.
    """
    lines = feed(spark, root)
    parsed = readings.valid_records(readings.explode_records(lines))
    return readings.deliveries(parsed, ("line_id", "record_no", *columns), sized_by=lines)


def valid_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid records with copies still present; the merge operators absorb them."""
    return readings.valid_records(readings.explode_records(feed(spark, root), keep=()))


# --- parsing and validation -------------------------------------------------

def wire_line_parse(spark: SparkSession, root: str) -> DataFrame:
    """Wire lines structured into readings, malformed fields kept as nulls."""
    return readings.parsed_wire_records(feed(spark, root))


def wire_line_validate(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of records the strict reading rejects, with the first failing field."""
    return readings.validation_report(feed(spark, root))


def wire_time_pattern_parse(spark: SparkSession, root: str, pattern: str = wire.WIRE_TIME_FORMAT) -> DataFrame:
    """Wire timestamps parsed with an explicit text pattern, truncated to whole seconds.

    Unlike the strict wire reading this accepts whatever the pattern accepts;
    text that does not match gives a null ``ts``.
    """
    recs = readings.records(feed(spark, root), keep=())
    text = F.get(F.split(F.col("record"), ",", -1), 0)
    parsed = F.date_trunc("second", F.try_to_timestamp(text, F.lit(pattern)))
    return recs.select("line_id", "record_no", text.alias("ts_text"), parsed.alias("ts"))


def sender_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sender: delivered lines, records, valid records and invalid ones by reason."""
    return quality.sender_quality(feed(spark, root))


def arrival_rate_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines and records per second of arrival time."""
    return quality.arrival_rate(feed(spark, root))


def replayed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """line_ids that arrived in more than one row."""
    return quality.replayed_deliveries(feed(spark, root))


def resent_values(spark: SparkSession, root: str) -> DataFrame:
    """Values a sender sent again under new line_ids."""
    return quality.resent_values(feed(spark, root))


def city_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw city names differing only in case, surrounding spaces or Unicode form."""
    return quality.spelling_variants(valid_deliveries(spark, root, "city"))


def city_key_summary(spark: SparkSession, root: str) -> DataFrame:
    """Temperature summary per city with spelling variants (case, spaces, Unicode form) merged."""
    return quality.city_key_summary(valid_deliveries(spark, root, "city", "temperature"))


def twelve_hour_clock_senders(spark: SparkSession, root: str) -> DataFrame:
    """Senders whose readings sit 12 hours off arrival: clocks printing 12-hour time without AM/PM."""
    return quality.twelve_hour_clock_senders(valid_deliveries(spark, root, "sender_id", "received_at", "ts"))


def twelve_hour_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Readings of 12-hour-clock senders with their event time moved next to arrival."""
    return quality.twelve_hour_corrections(valid_deliveries(spark, root, "sender_id", "received_at", "ts", "city", "temperature"))


def quarantine_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Readings won back from rejected records: quoted cities and temperatures with decimals."""
    return readings.recovered_records(feed(spark, root))


def sender_temperature_bias(spark: SparkSession, root: str) -> DataFrame:
    """Per sender, how much warmer or colder it reads than others in the same city and hour."""
    return calibration.sender_bias(valid_deliveries(spark, root, "sender_id", "ts", "city", "temperature"))


def city_temperature_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations off their city's mean in that hour."""
    return calibration.temperature_outliers(valid_deliveries(spark, root, "sender_id", "ts", "city", "temperature"))


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid records with their sender and arrival, copies still present."""
    return readings.valid_records(readings.explode_records(feed(spark, root)))


def sender_clock_offset(spark: SparkSession, root: str) -> DataFrame:
    """Per sender, the median offset of its event times from the newest one seen before, to spot fast clocks."""
    return clocks.sender_clock_offsets(_arrivals(spark, root), ids=feed(spark, root))


def watermark_delay_curve(spark: SparkSession, root: str) -> DataFrame:
    """How many readings a watermark of each possible delay would lose."""
    return clocks.watermark_delays(_arrivals(spark, root), ids=feed(spark, root))


def city_minute_series(spark: SparkSession, root: str) -> DataFrame:
    """Per city one temperature a minute, short gaps filled."""
    return series.minute_series(valid_deliveries(spark, root, "ts", "city", "temperature"))


def hot_reading_witnesses(spark: SparkSession, root: str) -> DataFrame:
    """For every reading above 40, how many readings of other senders bear it out."""
    return series.hot_witnesses(valid_deliveries(spark, root, "sender_id", "ts", "city", "temperature"))


def archive_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per city and hour, how many of the feed's readings the archive lacks or holds too often.

    The missing ones are written in the archive's form to a new folder below the checkpoint root.
    """
    deliveries, folder = feed(spark, root), new_work_dir(spark, "archive-counts")
    # Written once, as the repair and the report both read them.
    reconciliation.compared(readings.records(deliveries, keep=()), read_table(spark, root, "archived_readings"), deliveries).write.parquet(folder)
    counts = spark.read.parquet(folder)
    repair = reconciliation.missing_readings(counts).withColumn("batch_id", F.lit(None).cast("long"))
    write_city_partitioned(repair, new_work_dir(spark, "archive-repair"))
    return reconciliation.by_city_and_hour(counts)


# --- summaries --------------------------------------------------------------

def city_temperature_summary(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.city_summary(valid_deliveries(spark, root, "city", "temperature"))


def city_hourly_temperature(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.city_hourly(valid_deliveries(spark, root, "ts", "city", "temperature"))


def city_hot_share(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.city_hot_share(valid_deliveries(spark, root, "city", "temperature"))


def city_daily_extremes(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.city_daily_extremes(valid_deliveries(spark, root, "ts", "city", "temperature"))


def arrival_lag_by_sender(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.arrival_lag_by_sender(valid_deliveries(spark, root, "sender_id", "received_at", "ts"))


def approx_city_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per city: exact count, approximate median and 90th percentile temperature."""
    return sketches.quantiles_by(
        valid_deliveries(spark, root, "city", "temperature"), "city", F.col("temperature"), {"p50": 0.5, "p90": 0.9}, cast="int"
    )


def approx_sender_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per sender: exact count, approximate median and 99th percentile arrival lag."""
    return sketches.quantiles_by(
        valid_deliveries(spark, root, "sender_id", "received_at", "ts"),
        "sender_id",
        aggregates.lag_seconds(),
        {"p50_lag_s": 0.5, "p99_lag_s": 0.99},
        cast="double",
    )


def approx_city_heavy_hitters(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of valid readings: the hot keys to salt or split."""
    return sketches.heavy_hitters(valid_deliveries(spark, root, "city"), "city", share)


def feed_window_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sliding one-minute windows every 30 s over event time, counted per city."""
    from heatwave.operators.windows import sliding_count

    return sliding_count(valid_deliveries(spark, root, "ts", "city"), extra_keys=["city"])


# --- newer-wins merges ------------------------------------------------------

def newer_wins_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Latest event time per city, first arrival winning ties, into an empty table."""
    return merges.newer_wins(valid_arrivals(spark, root))


def _ids(spark: SparkSession, root: str) -> DataFrame:
    """Arrival numbers of the feed: sizes the scan blocks from one column, nothing parsed."""
    return feed(spark, root).select("line_id")


def accepted_readings(spark: SparkSession, root: str, block_rows: int = merges.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Readings a newer-wins upsert into an empty table accepts, in arrival order."""
    return merges.accepted_readings(valid_arrivals(spark, root), block_rows, _ids(spark, root))


def rejected_readings(spark: SparkSession, root: str, block_rows: int = merges.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Readings the upsert rejects, with the time that beat them: a tie or an older time."""
    return merges.rejected_readings(valid_arrivals(spark, root), block_rows, _ids(spark, root))


def parent_change_log(spark: SparkSession, root: str, block_rows: int = merges.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each accepted reading with the row it replaced (insert or update)."""
    return merges.change_log(valid_arrivals(spark, root), block_rows, _ids(spark, root))


def hot_cascade_child(spark: SparkSession, root: str, block_rows: int = merges.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sticky hot table of a cascade started empty."""
    accepted = merges.accepted_readings(valid_arrivals(spark, root), block_rows, _ids(spark, root))
    return merges.hot_child(accepted)


def late_readings(spark: SparkSession, root: str, block_rows: int = merges.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Readings more than five seconds behind the newest event time seen so far."""
    return merges.late_readings(valid_arrivals(spark, root), 5, block_rows, _ids(spark, root))
