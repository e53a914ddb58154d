"""Mixing of text sources to target weights by Sainte-Lague apportionment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.llm.work import word_count, written

EVERY = (Window.unboundedPreceding, Window.unboundedFollowing)


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, ceiling: float) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh ``weights`` in turn and split
    ``share`` times all sizes by weight.  A target stops at ``ceiling`` times
    its source's size and the excess goes to the others, again by weight.
    Sorted by how soon they fill up, the sources before any point are full,
    so the level that serves the rest is the highest of the running ones.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    filled = sources.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(ceiling))
    by_fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    whole = Window.orderBy(F.lit(0)).rowsBetween(*EVERY)
    full_before = F.coalesce(F.sum("_cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * F.lit(share) - full_before) / open_weight
    return (filled.withColumn("_level", level).withColumn("_level", F.max("_level").over(whole))
            .withColumn("target", F.least("_cap", F.col("_level") * F.col("_weight")))
            .drop("_weight", "_cap", "_level"))


def apportion(cells: DataFrame, group: str, key: str, weight: str, seats: str) -> DataFrame:
    """Share out ``seats`` of each ``group`` among its cells by highest quotients; adds ``quota``.

    Seat n of a cell has the quotient weight / (n - 1/2).  Rounding each exact
    share takes all seats whose quotient reaches the common divisor.  The few
    seats this gives too many or too few are taken back or given by quotient,
    so no cell lists more seats than its weight can win.
    """
    in_group = Window.partitionBy(group)
    total, size = F.sum(weight).over(in_group), F.count(F.lit(1)).over(in_group)
    exact = F.when(total > 0, F.col(seats) * F.col(weight) / total).otherwise(0.0)
    base = cells.withColumn("_base", F.floor(exact + 0.5).cast("long"))
    base = base.withColumn("_open", F.col(seats) - F.sum("_base").over(in_group))
    most = F.when(total > 0, F.ceil(F.col(weight) * (F.abs("_open") + size) / total) + 1).otherwise(0)
    base = base.withColumn("_most", F.when(F.col("_open") < 0, F.least(most, F.col("_base"))).otherwise(most))
    tried = base.where("_open <> 0 and _most > 0").select(
        group, key, "_open", F.col(weight).alias("_w"), "_base", F.explode(F.sequence(F.lit(1), "_most")).alias("_n"))
    quotient = F.when(F.col("_open") > 0, -F.col("_w") / (F.col("_base") + F.col("_n") - 0.5)).otherwise(
        F.col("_w") / (F.col("_base") - F.col("_n") + 0.5))
    rank = F.row_number().over(Window.partitionBy(group).orderBy("_quotient", key, "_n"))
    moved = (tried.withColumn("_quotient", quotient).withColumn("_rank", rank).where("_rank <= abs(_open)")
             .groupBy(group, key).agg(F.sum(F.signum("_open")).cast("long").alias("_moved")))
    return (base.join(moved, [group, key], "left")
            .withColumn("quota", F.col("_base") + F.coalesce("_moved", F.lit(0)))
            .drop("_base", "_open", "_most", "_moved"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, ceiling: float = 2.0,
                block_words: int = 64, shard_rows: int = 4096, seed: int = 17) -> DataFrame:
    """How many words of each document a mix of its sources takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words; null
    text: 0), ``source_size``, ``target`` (words the mix wants of the source)
    and ``taken`` (words it takes, repeats counted, at most ``ceiling`` times ``size``).

    Each source is dealt by a seeded hash into shards of about ``shard_rows``
    documents, so a source with a third of all rows is many shards.  Targets
    become blocks of ``block_words`` words: highest quotients give every source,
    then every shard, a whole number of blocks.  A shard orders its documents
    by hash, takes all of them as often as its quota covers it, and takes the
    blocks left over in a run from a seeded starting block, wrapping at the end.
    The same rows and seed give the same result.  Rows that are equal share
    their place in turn; an empty table gives no rows.
    """
    named = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source"))
    sized = written(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"))
                    .withColumn("_source", named), "mix-sizes")
    sources = sized.groupBy("_source").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                           F.count(F.lit(1)).alias("_rows"))
    sources = source_targets(sources, weights, share, ceiling)
    blocks = F.round(F.sum("target").over(Window.orderBy(F.lit(0)).rowsBetween(*EVERY)) / block_words).cast("long")
    sources = sources.withColumn("_seats", blocks).withColumn("_all", F.lit(0))
    sources = apportion(sources, "_all", "_source", "target", "_seats").withColumnRenamed("quota", "_blocks")
    sources = written(sources.select("_source", "source_size", "target", "_blocks",
                                     F.ceil(F.col("_rows") / shard_rows).alias("_shards")), "mix-sources")

    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"))
    dealt = (sized.join(sources, "_source").withColumn("_draw", drawn)
             .withColumn("_shard", F.pmod(F.xxhash64("_draw"), "_shards")))
    cells = dealt.groupBy("_source", "_shard").agg(F.sum("size").alias("_size"), F.first("_blocks").alias("_blocks"))
    cells = apportion(cells, "_source", "_shard", "_size", "_blocks")
    take = F.least(F.col("quota") * block_words, F.floor(F.col("_size") * ceiling)).cast("long")
    starts = F.greatest(F.lit(1), F.expr(f"_size div {block_words}"))
    cells = cells.where("_size > 0").withColumn("_take", take).select(
        "_source", "_shard", "_size", F.expr("_take div _size").alias("_full"), F.expr("_take % _size").alias("_rest"),
        (F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), starts) * block_words).alias("_from"))
    order = Window.partitionBy("_source", "_shard").orderBy("_draw", "doc_id", "size")
    placed = dealt.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(cells, ["_source", "_shard"], "left").withColumn("_start", F.col("_end") - F.col("size"))

    def overlap(low, high):
        return F.greatest(F.lit(0), F.least("_end", high) - F.greatest("_start", low))

    run = overlap(F.col("_from"), F.col("_from") + F.col("_rest")) + overlap(
        F.lit(0), F.col("_from") + F.col("_rest") - F.col("_size"))
    taken = F.coalesce(F.col("_full") * F.col("size") + run, F.lit(0)).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
