"""Rewrite of the reading archive as few large files per city.

The archive's stream adds small files with every micro-batch, and spellings of a name scatter a
city over several partitions.  A rewrite goes to a new folder next to the old one and counts
only once its last file is marked complete, so a stop halfway leaves readers on the old archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.operators.quality import city_key
from heatwave.plans.archive import PARTITIONED_ARCHIVE_SCHEMA, archive, write_city_partitioned
from heatwave.session import new_work_dir
from heatwave.streaming.sinks import child_names, mark_complete, path_exists

# A reading takes about 16 bytes in a file, so this makes files of about 128 MB.
COMPACT_ROWS_PER_FILE = 8 << 20
COMPLETE = "_COMPLETE"


def preferred_spellings(rows: DataFrame) -> DataFrame:
    """Each ``city`` as written and the ``name`` that most rows give it; equally frequent ones go by code points.

    Cities are the same if they differ only in case, white space around them or Unicode
    form.  The key is worked out once per spelling.
    """
    spellings = rows.where("city is not null").groupBy("city").agg(F.count(F.lit(1)).alias("n")).withColumn("key", city_key("city"))
    best = spellings.groupBy("key").agg(F.min(F.struct(-F.col("n"), "city")).alias("best"))
    return spellings.join(best, "key").select("city", F.col("best.city").alias("name"))


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all rewrites below ``root``, complete or not."""
    return sorted(int(name[8:]) for name in child_names(spark, root) if name.startswith("version="))


def compact_archive(rows: DataFrame, root: str, rows_per_file: int = COMPACT_ROWS_PER_FILE) -> str:
    """Write archived ``rows`` (``batch_id``, ``ts``, ``city``, ``temperature``) as a new version below ``root``.

    Every row stays, with its city's preferred spelling.  Returns the version's folder.
    """
    spark = rows.sparkSession
    folder = f"{root}/version={max([0, *versions(spark, root)]) + 1}"
    named = rows.join(preferred_spellings(rows), "city", "left").select("batch_id", "ts", F.col("name").alias("city"), "temperature")
    write_city_partitioned(named, folder, rows_per_file)
    mark_complete(spark, f"{folder}/{COMPLETE}")
    return folder


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest complete version; no rows if there is none."""
    complete = [v for v in versions(spark, root) if path_exists(spark, f"{root}/version={v}/{COMPLETE}")]
    if not complete:
        rows = spark.createDataFrame([], PARTITIONED_ARCHIVE_SCHEMA)
    else:
        folder = f"{root}/version={complete[-1]}"
        rows = spark.read.schema(PARTITIONED_ARCHIVE_SCHEMA).option("basePath", folder).parquet(folder)
    return rows.select("batch_id", "ts", F.col("reading_city").alias("city"), "temperature")


def archive_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The archive rewritten as few large files per city, read back."""
    folder = new_work_dir(spark, "compacted")
    compact_archive(archive(spark, root), folder)
    return read_compacted(spark, folder)
