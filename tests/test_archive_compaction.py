"""The archive's rewrite: every row stays, names settle, and an unfinished rewrite is never read."""

import datetime as dt
import glob
from collections import Counter

from heatwave.plans import compaction

ROWS = "batch_id BIGINT, ts TIMESTAMP, city STRING, temperature INT"
AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def rows_of(df):
    return Counter((r.batch_id, r.city, r.temperature) for r in df.collect())


def test_rewrite_joins_spellings_and_keeps_every_row(spark, work_dir):
    names = ["Oslo", "Oslo", "oslo ", "OSLO", "Z\u00fcrich", "Zu\u0308rich", None, "", " ", "12", "a/b=%c"]
    rows = spark.createDataFrame([(i // 11, AT, names[i % 11], i % 5) for i in range(220)], ROWS).repartition(6)
    first = compaction.compact_archive(rows, work_dir)
    found = compaction.read_compacted(spark, work_dir)
    # Equally frequent spellings: the first in code point order.
    name = {"oslo ": "Oslo", "OSLO": "Oslo", "Z\u00fcrich": "Zu\u0308rich", " ": ""}
    want = Counter((i // 11, name.get(names[i % 11], names[i % 11]), i % 5) for i in range(220))
    assert rows_of(found) == want
    # One file for each city, but for the null and the empty one, which share a folder.
    assert len(glob.glob(f"{first}/city=*/*.parquet")) <= len({n for _, n, _ in want})
    # A second rewrite, in smaller files, changes no row; an unfinished third is not read.
    second = compaction.compact_archive(found, work_dir, rows_per_file=20)
    assert second != first and rows_of(compaction.read_compacted(spark, work_dir)) == want
    assert len(glob.glob(f"{second}/city=Oslo/*.parquet")) > 1
    rows.limit(3).withColumnRenamed("city", "reading_city").write.parquet(f"{work_dir}/version=3/city=Oslo")
    assert rows_of(compaction.read_compacted(spark, work_dir)) == want
    assert compaction.compact_archive(rows, work_dir).endswith("version=4")


def test_rewrite_of_nothing(spark, work_dir):
    assert compaction.read_compacted(spark, f"{work_dir}/none").count() == 0
    compaction.compact_archive(spark.createDataFrame([], ROWS), work_dir)
    assert compaction.read_compacted(spark, work_dir).count() == 0
