"""Real streams fed file by file, restarted from their checkpoints and replayed."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from heatwave.operators import merges, readings
from heatwave.sources.tables import FEED_SCHEMA, stream_table
from heatwave.streaming import alerts, hourly, text_feed
from heatwave.streaming import feed as jobs
from heatwave.streaming.sinks import KeyedTables, latest_per_key, read_batches, run

DRAIN = {"availableNow": True}
BASE = dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
KEYED = "city STRING, date TIMESTAMP, temperature INT"


def made_up_feed(seed=7, n=120):
    """Invented wire deliveries: ties, late rows, copies, multi-record and bad values."""
    rng = random.Random(seed)
    cities = ["Oslo", "Rome", "Riga", "oslo"]
    rows = []
    for i in range(n):
        line_id = 1000 + i * 10
        recs = []
        for _ in range(rng.choice([1, 1, 1, 2])):
            ts = BASE + dt.timedelta(seconds=rng.randint(0, 40))
            recs.append(f"{ts:%Y-%m-%d %H:%M:%S},{rng.choice(cities)},{rng.randint(30, 46)}")
        value = "\n".join(recs)
        if i % 17 == 0:
            value = "bad,Oslo,50"
        if i % 23 == 0:
            value = f"{BASE:%Y-%m-%d %H:%M:%S},Rome,hot"
        row = (line_id, BASE + dt.timedelta(seconds=i), 1 + i % 3, value)
        rows.append(row)
        if i % 11 == 0:
            rows.append(row)  # a copy of the delivery
    return rows


def write_feed_files(spark, folder, rows, parts):
    os.makedirs(f"{folder}/feed_lines.parquet", exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        pdf = spark.createDataFrame(chunk, FEED_SCHEMA).toPandas()
        path = f"{folder}/feed_lines.parquet/part-{k:03d}.parquet"
        pdf.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cascade_stream_batches_restart_and_replay(spark, work_dir):
    rows = made_up_feed()
    src = f"{work_dir}/feed"
    write_feed_files(spark, src, rows[:150], 3)
    parent0 = spark.createDataFrame([("Oslo", BASE + dt.timedelta(seconds=20), 44), ("Riga", None, 30)], KEYED)
    child0 = spark.createDataFrame([("Rome", BASE, 50)], KEYED)
    tables = KeyedTables(spark, f"{work_dir}/tables", {"parent": parent0, "child": child0})
    ckpt = f"{work_dir}/ckpt"

    def start():
        stream = jobs.feed_stream(spark, src, max_files=1)
        return run(jobs.start_keyed_merge(stream, tables, jobs.CASCADE, ckpt, DRAIN, quarantine_dir=f"{work_dir}/bad"))

    start()
    assert tables.committed_versions() == [0, 1, 2]
    # New files after a restart continue from the checkpoint.
    write_feed_files(spark, f"{src}/later", rows[150:], 1)
    os.rename(f"{src}/later/feed_lines.parquet/part-000.parquet", f"{src}/feed_lines.parquet/part-900.parquet")
    start()
    # Replay the last batch: drop its commit so Spark runs it again.
    last = max(tables.committed_versions())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    start()
    final = tables.read()

    batch = spark.createDataFrame(rows, FEED_SCHEMA)
    valid = readings.valid_records(readings.explode_records(batch, keep=()))
    want_parent, want_child = merges.cascade(parent0, child0, valid, block_rows=16)
    cols = ["city", "date", "temperature"]
    assert rows_of(final["parent"], cols) == rows_of(want_parent, cols)
    assert rows_of(final["child"], cols) == rows_of(want_child, cols)
    quarantined = read_batches(spark, f"{work_dir}/bad").select("line_id", "record_no").distinct().count()
    assert quarantined == readings.invalid_records(readings.records(batch, keep=())).count()


def test_archive_exactly_once_across_restart(spark, work_dir):
    rows = made_up_feed(seed=3)
    src = f"{work_dir}/feed"
    write_feed_files(spark, src, rows[:80], 2)
    ckpt, out = f"{work_dir}/ckpt", f"{work_dir}/archive"

    def start():
        run(jobs.start_archive(jobs.feed_stream(spark, src, max_files=1), out, ckpt, DRAIN, rows_per_file=5))

    start()
    write_feed_files(spark, f"{src}/x", rows[80:], 1)
    os.rename(f"{src}/x/feed_lines.parquet/part-000.parquet", f"{src}/feed_lines.parquet/part-500.parquet")
    start()
    # Replay the last batch: its files are rewritten, not added.
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    start()
    got = jobs.read_archive(spark, out)
    want = readings.records(spark.createDataFrame(rows, FEED_SCHEMA), keep=())
    cols = ["line_id", "record_no", "city", "temperature"]
    assert rows_of(got, cols) == rows_of(want, cols)
    # A city with more rows than rows_per_file in a batch is split over several files.
    first_batch_oslo = [f for f in os.listdir(f"{out}/city=Oslo/batch_id=0") if f.endswith(".parquet")]
    assert len(first_batch_oslo) > 1
    # Reading one city touches only its partitions.
    assert all("/city=Oslo/" in f for f in jobs.read_archive(spark, out, city="Oslo").inputFiles())
    assert rows_of(jobs.read_archive(spark, out, city="Oslo"), cols) == rows_of(want.where("city = 'Oslo'"), cols)
    assert jobs.read_archive(spark, out, city="Nowhere").count() == 0


def test_last_value_state_survives_restart(spark, work_dir):
    rows = made_up_feed(seed=5)
    src = f"{work_dir}/feed"
    write_feed_files(spark, src, rows[:100], 2)
    ckpt, snaps = f"{work_dir}/ckpt", f"{work_dir}/snaps"
    run(jobs.start_last_value(jobs.feed_stream(spark, src, max_files=1), snaps, ckpt, DRAIN, show_rows=0))
    write_feed_files(spark, f"{src}/x", rows[100:], 1)
    os.rename(f"{src}/x/feed_lines.parquet/part-000.parquet", f"{src}/feed_lines.parquet/part-500.parquet")
    run(jobs.start_last_value(jobs.feed_stream(spark, src, max_files=1), snaps, ckpt, DRAIN, show_rows=0))
    state = read_batches(spark, f"{snaps}/state")
    newest = state.where(F.col("batch_id") == state.agg(F.max("batch_id")).scalar())
    valid = readings.valid_records(readings.records(spark.createDataFrame(rows, FEED_SCHEMA), keep=()))
    want = valid.groupBy("city").agg(F.max_by(F.struct("ts", "temperature"), F.struct("line_id", "record_no")).alias("x"))
    want = want.select("city", "x.ts", "x.temperature")
    assert rows_of(newest, ["city", "ts", "temperature"]) == rows_of(want, ["city", "ts", "temperature"])
    lines = spark.read.text(f"{snaps}/lines").where(F.col("batch_id") == newest.first().batch_id)
    assert lines.count() == want.count() and lines.first().value.startswith("(")


def test_window_count_drops_late_rows(spark, work_dir):
    src = f"{work_dir}/archive"
    os.makedirs(f"{src}/archived_readings.parquet")
    batches = [["10:00:10", "10:00:10", "10:00:40"], ["10:02:10"], ["10:02:11"], ["10:00:15", "10:02:01"]]
    for k, times in enumerate(batches):
        rows = [(k, dt.datetime.fromisoformat(f"2024-01-01T{t}+00:00"), "Oslo", 40) for t in times]
        path = f"{src}/archived_readings.parquet/part-{k}.parquet"
        spark.createDataFrame(rows, "batch_id BIGINT, ts TIMESTAMP, city STRING, temperature INT").toPandas().to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    stream = stream_table(spark, src, "archived_readings", "ts TIMESTAMP, city STRING, temperature INT", 1)
    out = f"{work_dir}/counts"
    run(jobs.start_window_count(stream, out, f"{work_dir}/ckpt", DRAIN))
    got = latest_per_key(read_batches(spark, out), ["window_start", "ts"])
    result = {(r.window_start.strftime("%H:%M:%S"), r.ts.strftime("%H:%M:%S")): r.n for r in got.collect()}
    assert result == {
        ("09:59:30", "10:00:10"): 2, ("10:00:00", "10:00:10"): 2, ("10:00:00", "10:00:40"): 1,
        ("10:00:30", "10:00:40"): 1, ("10:01:30", "10:02:10"): 1, ("10:02:00", "10:02:10"): 1,
        ("10:01:30", "10:02:11"): 1, ("10:02:00", "10:02:11"): 1, ("10:01:30", "10:02:01"): 1,
        ("10:02:00", "10:02:01"): 1,
    }


def write_drop(folder, name, lines, order):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def test_uncommitted_version_is_invisible(spark, work_dir):
    initial = spark.createDataFrame([("Oslo", BASE, 30)], KEYED)
    tables = KeyedTables(spark, f"{work_dir}/tables", {"parent": initial, "child": initial.limit(0)})
    v0 = spark.createDataFrame([("Oslo", BASE + dt.timedelta(seconds=5), 41)], KEYED)
    tables.write(0, {"parent": v0, "child": v0})
    # A crash after writing only the parent of version 1: no commit marker.
    spark.createDataFrame([("Oslo", BASE + dt.timedelta(seconds=9), 20)], KEYED).write.parquet(
        f"{work_dir}/tables/v=1/parent"
    )
    assert tables.committed_versions() == [0]
    seen = tables.read(before=2)
    assert [(r.city, r.temperature) for r in seen["parent"].collect()] == [("Oslo", 41)]
    # The retried batch rewrites version 1 completely and commits it.
    v1 = spark.createDataFrame([("Oslo", BASE + dt.timedelta(seconds=9), 20)], KEYED)
    tables.write(1, {"parent": v1, "child": v0})
    assert tables.committed_versions() == [0, 1]
    assert [r.temperature for r in tables.read()["parent"].collect()] == [20]


def test_versions_pruned_within_a_run_only(spark, work_dir):
    base = spark.createDataFrame([("Oslo", BASE, 30)], KEYED)
    root = f"{work_dir}/tables"
    # A version left by an earlier run is never removed.
    KeyedTables(spark, root, {"parent": base}, keep=None).write(0, {"parent": base})
    tables = KeyedTables(spark, root, {"parent": base}, keep=2)
    for version in range(1, 6):
        tables.write(version, {"parent": base})
    assert tables.committed_versions() == [0, 4, 5]
    assert [r.city for r in tables.read(before=5)["parent"].collect()] == ["Oslo"]


def test_late_deliveries_count_and_late_copies_do_not(spark, work_dir):
    hour = dt.timedelta(hours=1)
    first = (1, BASE, 1, f"{BASE:%Y-%m-%d %H:%M:%S},Oslo,20")
    rows = [first, (2, BASE + 4 * hour, 1, first[3]), (3, BASE + hour, 1, first[3]), first]
    write_feed_files(spark, f"{work_dir}/late", rows, 4)
    stream = jobs.feed_stream(spark, f"{work_dir}/late", max_files=1)
    run(jobs.start_archive(stream, f"{work_dir}/archive", f"{work_dir}/check", DRAIN))
    assert sorted(r.line_id for r in jobs.read_archive(spark, f"{work_dir}/archive").select("ts").join(
        spark.read.parquet(f"{work_dir}/archive").select("ts", "line_id"), "ts").select("line_id").distinct().collect()) == [1, 2, 3]
    assert jobs.read_archive(spark, f"{work_dir}/archive").count() == 3


def replay_last_batch(checkpoint):
    """Forget that the last batch was committed, so that Spark runs it again."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def alerts_row_by_row(rows, limit=40):
    """Alerts of made-up deliveries, following each reading as it arrives."""
    found, last = [], {}
    valid = readings.valid_records(readings.records(rows, keep=())).orderBy("line_id", "record_no").collect()
    for r in valid:
        date, alert = last.get(r.city, (None, None))
        if date is not None and r.ts <= date:
            continue
        if r.temperature > limit:
            if alert is None:
                alert = [r.city, r.ts, None, 0, 0]
                found.append(alert)
            alert[3], alert[4] = alert[3] + 1, max(alert[4], r.temperature)
        elif alert is not None:
            alert[2], alert = r.ts, None
        last[r.city] = (r.ts, alert)
    return sorted(map(tuple, found), key=str)


def test_hot_alerts_under_any_batches_restart_and_replay(spark, work_dir):
    rng = random.Random(2)
    rows = [(i, BASE, 1, f"{BASE + dt.timedelta(seconds=i // 3 + rng.randint(-4, 4)):%Y-%m-%d %H:%M:%S},{rng.choice(['Oslo', 'Riga'])},"
             f"{rng.choice([38, 40, 41, 45])}") for i in range(300)]
    want = alerts_row_by_row(spark.createDataFrame(rows, FEED_SCHEMA))
    assert len(want) > 15 and sum(a[2] is None for a in want) <= 2
    for parts in (1, 7):
        src, out, ckpt = f"{work_dir}/feed{parts}", f"{work_dir}/alerts{parts}", f"{work_dir}/ckpt{parts}"
        write_feed_files(spark, src, rows[:150], parts)

        def start():
            run(alerts.start_hot_alerts(jobs.feed_stream(spark, src, max_files=1), out, ckpt, DRAIN, show_rows=0))

        start()
        assert sorted(map(tuple, alerts.read_alerts(spark, out).collect()), key=str) == alerts_row_by_row(
            spark.createDataFrame(rows[:150], FEED_SCHEMA))
        write_feed_files(spark, f"{src}/x", rows[150:] + rows[:9], 1)  # with late copies
        os.rename(f"{src}/x/feed_lines.parquet/part-000.parquet", f"{src}/feed_lines.parquet/part-500.parquet")
        start()
        replay_last_batch(ckpt)
        start()
        assert sorted(map(tuple, alerts.read_alerts(spark, out).collect()), key=str) == want


def test_backlog_runs_in_bounded_batches(spark, work_dir):
    rows = made_up_feed(seed=9)
    write_feed_files(spark, f"{work_dir}/feed", rows, 6)
    counts = {}
    for limit in (1, 1 << 30):
        ckpt, out = f"{work_dir}/ckpt{limit}", f"{work_dir}/counts{limit}"
        stream = jobs.feed_stream(spark, f"{work_dir}/feed", max_bytes=limit)
        run(jobs.start_running_count_by_ts(stream, out, ckpt, DRAIN, show_rows=0))
        batches = read_batches(spark, out)
        counts[batches.select("batch_id").distinct().count()] = rows_of(latest_per_key(batches, ["ts"]), ["n"]), latest_per_key(
            batches, ["ts"]).count()
    assert set(counts) == {1, 6} and counts[1] == counts[6]


def test_text_feed_equals_numbered_feed(spark, work_dir):
    # Made-up lines, some of them empty or unreadable, in files that are read in several splits.
    rng = random.Random(12)
    names = [f"{i:02d}/feed.txt" for i in range(5)]
    texts = [[rng.choice(["", "bad,Oslo,1", f"{BASE + dt.timedelta(seconds=rng.randint(0, 90)):%Y-%m-%d %H:%M:%S},"
                          f"{rng.choice(['Oslo', 'Riga', 'Rome'])},{rng.randint(36, 46)}"]) for _ in range(60)] for _ in names]
    parent = spark.createDataFrame([("Oslo", BASE + dt.timedelta(seconds=30), 44), ("Lima", BASE, 41)], KEYED)
    child = spark.createDataFrame([("Oslo", BASE, 50)], KEYED)
    tables = text_feed.text_feed_tables(spark, f"{work_dir}/tables", parent, child)

    def start():
        stream = text_feed.stream_text_feed(spark, f"{work_dir}/feed", 2)
        run(text_feed.start_text_feed_merge(stream, tables, f"{work_dir}/ckpt", DRAIN, f"{work_dir}/bad"))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    for k in range(3):
        write_drop(f"{work_dir}/feed", names[k], texts[k], k)
    start()
    for k in range(3, 5):  # numbering goes on after a restart
        write_drop(f"{work_dir}/feed", names[k], texts[k], k)
    start()
    replay_last_batch(f"{work_dir}/ckpt")
    start()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")

    lines = [(name, no, text) for name, some in zip(names, texts) for no, text in enumerate(some, 1)]
    feed = spark.createDataFrame([(i, BASE, 1, text) for i, (_, _, text) in enumerate(lines, 1)], FEED_SCHEMA)
    valid = readings.valid_records(readings.explode_records(feed, keep=()))
    want = merges.cascade(parent, child, valid)
    found = text_feed.stored_readings(tables).collect()
    for target, table in zip(("parent", "child"), want):
        assert sorted((r.city, r.date, r.temperature) for r in found if r.target == target) == rows_of(table, ["city", "date", "temperature"])
    held = {(name, no): text for name, no, text in lines}
    for r in found:
        if r.file_name is None:
            assert r.city == "Lima" or r.date.second in (0, 30)
        else:
            assert held[r.file_name, r.line_no] == f"{r.date:%Y-%m-%d %H:%M:%S},{r.city},{r.temperature}"
    assert sum(r.file_name is not None for r in found) >= 4
    assert read_batches(spark, f"{work_dir}/bad").count() == len(lines) - valid.count()


def test_upsert_alone_keeps_no_copy_of_its_records(spark, work_dir, monkeypatch):
    kept, upsert = [], merges.upsert

    def watched(stored, valid):
        kept.append("InMemoryRelation" in valid._jdf.queryExecution().withCachedData().toString())
        return upsert(stored, valid)

    monkeypatch.setattr(merges, "upsert", watched)
    write_feed_files(spark, f"{work_dir}/feed", made_up_feed(), 1)
    stored = []
    for quarantine in (None, f"{work_dir}/bad"):
        tables = KeyedTables(spark, f"{work_dir}/tables-{len(stored)}", {"parent": spark.createDataFrame([("Lima", None, 1)], KEYED)})
        run(jobs.start_keyed_merge(jobs.feed_stream(spark, f"{work_dir}/feed"), tables, jobs.UPSERT, f"{work_dir}/ckpt-{len(stored)}", DRAIN, quarantine))
        stored.append(sorted(map(str, tables.read()["parent"].collect())))
    assert kept == [False, True]
    assert stored[0] == stored[1] and len(stored[0]) == 5


def test_text_feed_reads_each_line_once(spark, work_dir, monkeypatch):
    searches, search = [], merges.accepted_against
    monkeypatch.setattr(merges, "accepted_against", lambda *args, **options: searches.append(1) or search(*args, **options))
    for k in range(2):  # made-up readings, each newer than the one before
        write_drop(f"{work_dir}/feed", f"{k}.txt", [f"{BASE + dt.timedelta(minutes=k, seconds=i):%Y-%m-%d %H:%M:%S},Oslo,{30 + i}" for i in range(20)], k)
    tables = text_feed.text_feed_tables(spark, f"{work_dir}/tables", spark.createDataFrame([], KEYED), spark.createDataFrame([], KEYED))
    query = run(text_feed.start_text_feed_merge(text_feed.stream_text_feed(spark, f"{work_dir}/feed"), tables, f"{work_dir}/ckpt", DRAIN, f"{work_dir}/bad"))
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 40
    assert len(searches) == 1
    assert sorted((r.target, r.temperature, r.file_name, r.line_no) for r in text_feed.stored_readings(tables).collect()) == [
        ("child", 49, "1.txt", 20), ("parent", 49, "1.txt", 20)]


def test_hourly_reports_are_published_once_and_corrected(spark, work_dir):
    def line(i, received, ts, temperature):
        at = BASE + dt.timedelta(minutes=ts)
        return (i, BASE + dt.timedelta(minutes=received), 1, f"{at:%Y-%m-%d %H:%M:%S},Oslo,{temperature}")

    # One file after the other: two readings, a copy while the hour is open, its close, a late reading, nothing new for it.
    batches = [[line(1, 1, 0, 20), line(2, 2, 1, 30)], [line(1, 1, 0, 20)], [line(3, 61, 61, 10)], [line(4, 62, 5, 40)], [line(5, 63, 62, 12)]]
    for k, rows in enumerate(batches):
        write_feed_files(spark, f"{work_dir}/x{k}", rows, 1)
        os.makedirs(f"{work_dir}/feed/feed_lines.parquet", exist_ok=True)
        os.utime(f"{work_dir}/x{k}/feed_lines.parquet/part-000.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
        os.rename(f"{work_dir}/x{k}/feed_lines.parquet/part-000.parquet", f"{work_dir}/feed/feed_lines.parquet/part-{k}.parquet")
        if k in (2, 4):
            for _ in range(2):
                run(hourly.start_hourly_reports(jobs.feed_stream(spark, f"{work_dir}/feed", max_files=1), f"{work_dir}/out", f"{work_dir}/ckpt", DRAIN))
                replay_last_batch(f"{work_dir}/ckpt")
    found = read_batches(spark, f"{work_dir}/out").orderBy("batch_id").collect()
    assert [(r.batch_id, r.n_on_time, r.avg_on_time, r.n_late, r.avg_temperature, r.corrected) for r in found] == [
        (2, 2, 25.0, 0, 25.0, False), (3, 2, 25.0, 1, 30.0, True)]


def test_spells_are_numbered_day_by_day(spark, monkeypatch):
    monkeypatch.setattr("heatwave.session.TASK_ROWS", 20)
    start = dt.datetime(2024, 3, 1)
    # One city, a reading every hour; each fifth and sixth is hot.
    rows = [("A", start + dt.timedelta(hours=i), 45 if i % 6 > 3 else 20) for i in range(240)]
    found = alerts.numbered_spells(spark.createDataFrame(rows, "city STRING, ts TIMESTAMP, temperature INT"))
    assert found.rdd.getNumPartitions() == 12
    cold = 0
    want = {}
    for _, ts, temperature in rows:
        want[ts] = cold
        cold += temperature <= 40
    got = {r.ts: (r.temperature, r.spell) for r in found.collect()}
    assert all(want[ts] == spell for ts, (_, spell) in got.items())
    # All hot readings stay, and what ends each of their spells.
    assert sum(t > 40 for t, _ in got.values()) == 80
    assert {ts + dt.timedelta(hours=1) for ts, (t, _) in got.items() if t > 40} - {rows[-1][1] + dt.timedelta(hours=1)} <= set(got)
    assert len(got) < 140
