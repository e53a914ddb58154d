"""Newer-wins merges against a row-by-row model of the keyed-table statements."""

import datetime as dt
import random

import pytest

from heatwave.operators import merges, readings

BASE = dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = "line_id BIGINT, record_no INT, city STRING, ts TIMESTAMP, temperature INT"
KEYED = "city STRING, date TIMESTAMP, temperature INT"


def at(second):
    return None if second is None else BASE + dt.timedelta(seconds=second)


def readings_df(spark, rows):
    return spark.createDataFrame([(ln, rn, c, at(s), t) for ln, rn, c, s, t in rows], SCHEMA)


def keyed_df(spark, table):
    return spark.createDataFrame([(c, at(s), t) for c, (s, t) in table.items()], KEYED)


def as_table(df, date_col="date"):
    out = {}
    for r in df.collect():
        d = r[date_col]
        out[r.city] = (None if d is None else int((d.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()), r.temperature)
    return out


def model(parent0, child0, rows, hot=40, warm=35):
    """Statement-by-statement model: each reading upserts the parent, then the child
    is offered every hot parent row; ties keep what is stored."""
    parent = dict(parent0)
    child = dict(child0)
    warm_table = {c: v for c, v in parent0.items() if v[1] > warm}
    accepted, seen = [], set()

    def offer(table, city, row):
        cur = table.get(city)
        if cur is None or (row[0] is not None and (cur[0] is None or row[0] > cur[0])):
            table[city] = row

    for city, row in parent0.items():
        if row[1] > hot:
            offer(child, city, row)
    for ln, rn, city, s, t in sorted(rows, key=lambda r: (r[0], r[1])):
        if (ln, rn) in seen:
            continue
        seen.add((ln, rn))
        cur = parent.get(city)
        if cur is None or (cur[0] is not None and s > cur[0]):
            parent[city] = (s, t)
            accepted.append((ln, rn))
            if t > hot:
                offer(child, city, (s, t))
            if t > warm:
                warm_table[city] = (s, t)
    return parent, child, warm_table, accepted


def random_history(seed, n=60):
    rng = random.Random(seed)
    cities = ["Oslo", "Rome", "oslo", "Riga"]
    rows, line = [], 0
    while len(rows) < n:
        line += rng.randint(1, 3)
        for rn in range(1, rng.choice([1, 1, 1, 2]) + 1):
            rows.append((line, rn, rng.choice(cities), rng.randint(0, 12), rng.randint(33, 44)))
        if rng.random() < 0.1:
            rows.append(rows[-1])  # a copy of the delivery
    if seed % 2:
        rng.shuffle(rows)  # row order must not matter; arrival order is (line_id, record_no)
    parent0 = {"Oslo": (5, 42), "Riga": (None, 30), "Kyiv": (3, 41)}
    child0 = {"Oslo": (1, 45), "Rome": (2, 50)}
    return rows, parent0, child0


def test_fixture_histories(spark):
    # (second, temperature) per city in arrival order, tables start empty.
    hist = {
        "Oslo": [(10, 45), (20, 20), (15, 60)],
        "Rome": [(10, 30), (10, 50)],
        "Riga": [(10, 41), (30, 42)],
        "San Marino": [(10, 40)],
        "Baku": [(10, 35)],
    }
    rows, line = [], 0
    for city, items in hist.items():
        for s, t in items:
            line += 1
            rows.append((line, 1, city, s, t))
    df = readings_df(spark, rows)
    assert as_table(merges.newer_wins(df)) == {
        "Oslo": (20, 20), "Rome": (10, 30), "Riga": (30, 42), "San Marino": (10, 40), "Baku": (10, 35)
    }
    acc = merges.accepted_readings(df, block_rows=2)
    assert as_table(merges.hot_child(acc)) == {"Oslo": (10, 45), "Riga": (30, 42)}
    empty = spark.createDataFrame([], KEYED)
    assert as_table(merges.threshold_overwrite(empty, df, block_rows=2)) == {
        "Oslo": (10, 45), "Riga": (30, 42), "San Marino": (10, 40)
    }


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("block_rows", [3, 1 << 20])
def test_cascade_matches_model(spark, seed, block_rows):
    rows, parent0, child0 = random_history(seed)
    want_parent, want_child, want_warm, want_acc = model(parent0, child0, rows)
    df = readings_df(spark, rows)
    parent, child = merges.cascade(keyed_df(spark, parent0), keyed_df(spark, child0), df, block_rows=block_rows)
    assert as_table(parent) == want_parent
    assert as_table(child) == want_child
    warm = merges.threshold_overwrite(keyed_df(spark, parent0), df, block_rows=block_rows)
    assert as_table(warm) == want_warm
    _, _, _, empty_acc = model({}, {}, rows)
    got_acc = sorted((r.line_id, r.record_no) for r in merges.accepted_readings(df, block_rows).collect())
    assert got_acc == sorted(empty_acc)


@pytest.mark.parametrize("block_rows", [2, 1 << 20])
def test_rejected_and_change_log(spark, block_rows):
    rows = [(1, 1, "A", 10, 40), (2, 1, "A", 10, 41), (3, 1, "A", 5, 42), (4, 1, "A", 11, 43), (4, 1, "A", 11, 43),
            (5, 1, "B", 1, 1), (5, 2, "B", 3, 2)]
    df = readings_df(spark, rows)
    rej = {(r.line_id, r.reason, r.prior_ts.second) for r in merges.rejected_readings(df, block_rows).collect()}
    assert rej == {(2, "tie", 10), (3, "older", 10)}
    log = {(r.line_id, r.record_no): (r.change, r.prev_temperature) for r in merges.change_log(df, block_rows).collect()}
    assert log == {(1, 1): ("insert", None), (4, 1): ("update", 40), (5, 1): ("insert", None), (5, 2): ("update", 1)}


@pytest.mark.parametrize("block_rows", [2, 1 << 20])
def test_late_readings_global_mark(spark, block_rows):
    rows = [(1, 1, "A", 100, 1), (2, 1, "B", 96, 1), (3, 1, "B", 94, 1), (4, 1, "C", 110, 1), (5, 1, "A", 104, 1)]
    late = {r.line_id: r.mark for r in merges.late_readings(readings_df(spark, rows), 5, block_rows).collect()}
    assert set(late) == {3, 5}
    assert late[5].replace(tzinfo=dt.timezone.utc) == at(105)


def test_upsert_null_stored_date_blocks(spark):
    stored = keyed_df(spark, {"A": (None, 10), "B": (5, 20)})
    rows = readings_df(spark, [(1, 1, "A", 50, 1), (2, 1, "B", 5, 2), (3, 1, "C", 1, 3)])
    assert as_table(merges.upsert(stored, rows)) == {"A": (None, 10), "B": (5, 20), "C": (1, 3)}


def test_scan_blocks_stay_small_with_outliers_and_gaps(spark):
    n = 20_000
    plain = spark.range(n).selectExpr("id as line_id")
    outlier = plain.union(spark.range(10**12, 10**12 + 1))
    gaps = spark.range(n).selectExpr("id + (id div 5000) * 10000000000 as line_id")
    spaced = spark.range(n).selectExpr("id * 1000 as line_id")
    for ids in (plain, outlier, gaps, spaced):
        span = merges.block_span(ids, 2048)
        blocks = [r["count"] for r in ids.groupBy((ids.line_id / span).cast("long")).count().collect()]
        assert max(blocks) <= 2 * 2048
        assert len(blocks) <= n / 1024 + 10


def test_shuffles_get_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr("heatwave.session.TASK_ROWS", 100)
    feed = spark.range(5000).selectExpr("id as line_id", "'x' as value")
    assert readings.deliveries(feed).rdd.getNumPartitions() == 50
    rows = readings_df(spark, [(i, 1, "A", i, 1) for i in range(3000)])
    accepted = merges.accepted_readings(rows)
    assert accepted.rdd.getNumPartitions() == 30 and accepted.count() == 3000


def test_accepted_readings_carry_their_payload(spark):
    rows = readings_df(spark, [(1, 1, "A", 5, 1), (2, 1, "A", 4, 2), (3, 1, "A", 6, 3)]).selectExpr("*", "concat('file-', line_id) as file_name")
    found = merges.accepted_against(keyed_df(spark, {"A": (4, 10)}), rows, payload=("file_name",)).collect()
    assert sorted((r.line_id, r.file_name) for r in found) == [(1, "file-1"), (3, "file-3")]
