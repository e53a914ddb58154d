"""Wire records, tokens and CSV fields on hand-made rows (including odd ones)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heatwave.functions import wire
from heatwave.operators import readings

T = dt.datetime(2024, 1, 1, 10, 0, 10, tzinfo=dt.timezone.utc)


def feed_of(spark, values):
    rows = [(i + 1, T, 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id BIGINT, received_at TIMESTAMP, sender_id INT, value STRING")


def as_utc(ts):
    return None if ts is None else ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts


@pytest.mark.parametrize(
    "line, expected, reason",
    [
        ("2024-01-01 10:00:10,Oslo,45", (T, "Oslo", 45), None),
        ("2024-01-01 10:00:10,San Marino,35", (T, "San Marino", 35), None),
        ("2024-01-01 10:00:10,Oslo,45,x", (T, "Oslo", 45), None),
        ("bad,Oslo,45", (None, "Oslo", 45), "bad_timestamp"),
        ("2024-01-01 10:00:10,Oslo", (T, "Oslo", None), "bad_temperature"),
        ("2024-01-01 10:00:10,Oslo,hot", (T, "Oslo", None), "bad_temperature"),
        ("2024-01-01 10:00:10,Oslo,36.5", (T, "Oslo", None), "bad_temperature"),
        ("2024-01-01 10:00:10,Oslo, 41", (T, "Oslo", 41), None),
        ("2024-01-01 10:00:10,Oslo,+7", (T, "Oslo", 7), None),
        ("2024-01-01 10:00:10,Oslo,NaN", (T, "Oslo", None), "bad_temperature"),
        ("2024-01-01 10:00:10,Oslo,2e1", (T, "Oslo", None), "bad_temperature"),
        ("2024-01-01 10:00:10,Oslo,99999999999", (T, "Oslo", None), "bad_temperature"),
        ('2024-01-01 10:00:10,"a,b",45', (T, '"a', None), "bad_temperature"),
        ("2024-01-01 10:00:10,,45", (T, "", 45), "missing_city"),
        ("2024-02-30 10:00:10,Oslo,45", (None, "Oslo", 45), "bad_timestamp"),
        ("2024-01-01T10:00:10,Oslo,45", (None, "Oslo", 45), "bad_timestamp"),
        (" 2024-01-01 10:00:10,Oslo,45", (None, "Oslo", 45), "bad_timestamp"),
        ("", (None, None, None), "bad_timestamp"),
    ],
)
def test_record_fields(spark, line, expected, reason):
    recs = readings.with_reason(readings.explode_records(feed_of(spark, [line]), keep=())).collect()
    assert len(recs) == 1
    r = recs[0]
    assert (as_utc(r.ts), r.city, r.temperature) == expected
    assert r.reason == reason


def test_split_records(spark):
    values = ["a\nb", "a\r\nb\r", "a\n\nb\n\n", "", "\n", "x\ry"]
    recs = readings.explode_records(feed_of(spark, values), keep=()).orderBy("line_id", "record_no")
    got = {}
    for r in recs.collect():
        got.setdefault(r.line_id, []).append((r.record_no, r.record))
    assert got[1] == [(1, "a"), (2, "b")]
    assert got[2] == [(1, "a"), (2, "b")]
    assert got[3] == [(1, "a"), (2, ""), (3, "b")]
    assert got[4] == [(1, "")]
    assert 5 not in got
    assert got[6] == [(1, "x"), (2, "y")]


def test_copies_collapse(spark):
    rows = [(7, T, 1, "2024-01-01 10:00:10,Oslo,45")] * 3 + [(8, T, 1, "2024-01-01 10:00:10,Oslo,45")]
    feed = spark.createDataFrame(rows, "line_id BIGINT, received_at TIMESTAMP, sender_id INT, value STRING")
    assert readings.records(feed).count() == 2


def test_wire_timestamp_is_utc_regardless_of_pattern(spark):
    df = spark.createDataFrame([("2024-03-04 12:53:59",)], "s STRING")
    got = df.select(wire.wire_timestamp(F.col("s")).alias("t")).first().t
    assert as_utc(got) == dt.datetime(2024, 3, 4, 12, 53, 59, tzinfo=dt.timezone.utc)


def test_a_unicode_line_separator_is_no_line_break(spark):
    from heatwave.functions.wire import split_records

    # A made-up value: a record, a line break, then a record that is one U+2028.
    row = spark.createDataFrame([("a\n\u2028",)], "value string").select(split_records(F.col("value")).alias("r")).first()
    assert row.r == ["a", "\u2028"]


def test_rejected_records_are_read_again_with_quotes(spark):
    # Records made up for the test.
    start = "2024-01-01 10:00:10,"
    values = [start + '"Kelby, North",36.5', start + '"a""b", -.5 ,x', start + "Oslo,7.", start + "Oslo,45", start + '"",1.5',
              start + '"a"b",1.5', start + "Oslo,.", "bad,Oslo,1.5", start + '"open,1.5', start + "Oslo,1.5.2", "", start + 'Oslo,"3.5"']
    found = {r.line_id: (r.record_no, as_utc(r.ts), r.city, r.temperature) for r in
             readings.recovered_records(feed_of(spark, values)).collect()}
    assert found == {1: (1, T, "Kelby, North", 36.5), 2: (1, T, 'a"b', -0.5), 3: (1, T, "Oslo", 7.0), 6: (1, T, '"a"b"', 1.5),
                     9: (1, T, '"open', 1.5), 12: (1, T, "Oslo", 3.5)}
