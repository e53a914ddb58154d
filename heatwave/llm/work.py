"""Steps the operators share: written intermediate tables, row numbers, linked groups."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import heatwave
from heatwave.session import new_work_dir
from heatwave.sources.tables import read_table

# monotonically_increasing_id() keeps the row's place in its partition in the low 33 bits.
PLACE_BITS = 33


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts lineage: a lost executor costs a reread, never a recomputation,
    and values that depend on how rows were dealt out stay as they are.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_package(spark: SparkSession) -> None:
    """Give this package to the session's Python workers, wherever the session was started."""
    context = spark.sparkContext
    if getattr(context, "_heatwave_sent", False):
        return
    package = Path(heatwave.__file__).parent
    folder = tempfile.mkdtemp(prefix="heatwave-package-")
    context.addPyFile(shutil.make_archive(f"{folder}/heatwave", "zip", package.parent, package.name))
    context._heatwave_sent = True


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    send_package(spark)
    return read_table(spark, root, "documents")


def numbered(df: DataFrame, keys: list[str], size: str | None = None, purpose: str = "order") -> DataFrame:
    """Give rows their place in the order of ``keys``, without a global sort in one task.

    Adds ``position`` (from 0, gapless), ``total_rows`` and, with ``size``,
    ``before`` (the sizes of all earlier rows, null sizes as 0).  Rows are range
    partitioned and numbered inside their partition; what earlier partitions
    hold is added from a table with one row per partition, which the number of
    shuffle partitions bounds.  Keys should end in a unique column, so that
    equal values can be split over partitions.
    """
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = written(rows.withColumn("_place", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("_place", PLACE_BITS)
    rows = rows.withColumn("_part", part)
    amount = F.coalesce(F.col(size), F.lit(0)).cast("long") if size else F.lit(0).cast("long")
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bases = parts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_before"),
        F.sum("_rows").over(every).alias("total_rows"),
    )
    out = rows.join(F.broadcast(bases), "_part")
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    out = out.withColumn("position", F.col("_rows_before") + place)
    if size:
        inside = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("before", F.col("_size_before") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return out.drop("_part", "_place", "_rows_before", "_size_before")


def linked_groups(edges: DataFrame, purpose: str = "groups") -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b``: long) as (``node``, ``group``).

    ``group`` is the smallest node that links reach.  Every round hangs each
    node's larger neighbours below its smallest one, then each node's smaller
    neighbours below the smallest of them.  Both steps keep components, send
    at most as many links as they get, and end in stars after a number of
    rounds that grows with the logarithm of the longest chain.  A node with
    very many links is met by partial aggregation and a join, never gathered.
    """
    def smallest(links: DataFrame) -> DataFrame:
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        return links.join(least.withColumn("m", F.least("u", "m")), "u")

    links = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), purpose)

    def hanging(links: DataFrame) -> bool:
        """Whether some node hangs below two others, or below one that hangs itself."""
        sides = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
            links.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
        return not sides.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where(
            "below + above > 1 and below > 0").isEmpty()

    while hanging(links):
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = smallest(both).where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        small = smallest(large.select(F.col("a").alias("u"), F.col("b").alias("v")))
        links = written(
            small.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
                small.select(F.col("u").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct(), purpose)
    # Stars.  Links always lead from a larger node to a smaller one, so each centre is the smallest of its group.
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return stars.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and U+0009 to U+000D."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
