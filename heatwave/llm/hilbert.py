"""Shards along a Hilbert curve, so that files can be pruned by several columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from heatwave.llm.work import numbered


def curve_index(cell: Sequence[int], bits: int) -> int:
    """Place on the Hilbert curve of a cell of the cube with side ``2**bits``.

    Works from the top bit down: each level says which half the cell lies in
    along every axis, and the lower bits are turned as the curve turns there.
    """
    axes, last = list(cell), len(cell) - 1
    for level in range(bits - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for i, value in enumerate(axes):
            if value & bit:
                axes[0] ^= lower
            else:
                turn = (axes[0] ^ axes[i]) & lower
                axes[0] ^= turn
                axes[i] ^= turn
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if axes[last] & (1 << level):
            flip ^= (1 << level) - 1
    index = 0
    for level in range(bits - 1, -1, -1):
        for value in axes:
            index = index << 1 | ((value ^ flip) >> level) & 1
    return index


def _string_bounds(df: DataFrame, name: str, levels: int) -> list[str]:
    """The whole strings at which rows in the order of ``name`` pass each ``levels``-th part."""
    values = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    values = numbered(values, ["value"], "rows", "hilbert-values")
    total = values.agg(F.sum("rows")).first()[0] or 1
    passed = values.where(f"(before + rows) * {levels} div {total} > before * {levels} div {total}")
    return [r.value for r in passed.select("value").collect()]


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], ties: Sequence[str], shards: int,
                   bits: int = 4) -> DataFrame:
    """Cut ``df`` into ``shards`` runs along a Hilbert curve over ``dimensions``.

    Each dimension is quantised to ``2**bits`` levels at its quantiles,
    approximate ones for numbers (null: level 0).  Rows sort by curve index, then by ``ties``,
    which should end in a unique column.  Shards get row counts at most one
    apart, however many rows share a cell.  Adds ``curve``, ``shard`` (from 0)
    and ``slot`` (place in the shard, gapless from 0); columns of those names
    are replaced.  An empty table stays empty.
    """
    levels, width = 1 << bits, bits * len(dimensions)
    if width > 12:
        raise ValueError("the curve table holds at most 4096 cells: use fewer dimensions or bits")
    cuts = [i / levels for i in range(1, levels)]
    strings = {d for d in dimensions if isinstance(df.schema[d].dataType, StringType)}
    keys = [F.col(d) if d in strings else F.col(d).cast("double") for d in dimensions]
    numbers = [F.percentile_approx(F.col(d).cast("double"), cuts, 1000).alias(d) for d in dimensions if d not in strings]
    found = df.agg(F.count(F.lit(1)), *numbers).first()
    found = [_string_bounds(df, d, levels) if d in strings else found[d] for d in dimensions]
    cell = F.lit(0)
    for key, bounds in zip(keys, found):
        level = F.lit(0)
        for bound in sorted(set(bounds or ())):
            level = level + F.coalesce(key > F.lit(bound), F.lit(False)).cast("int")
        cell = cell * levels + level
    table = ",".join(
        str(curve_index([code >> bits * (len(dimensions) - 1 - i) & levels - 1 for i in range(len(dimensions))], bits))
        for code in range(1 << width))
    kept = [c for c in df.columns if c not in ("curve", "shard", "slot")]
    order = {f"_tie{i}": F.col(c) for i, c in enumerate(ties)}
    # The rows travel as one column, so their names can't clash with those used here.
    curved = df.select(F.struct(*kept).alias("_row"), F.split(F.lit(table), ",")[cell].cast("int").alias("curve"),
                       *[c.alias(name) for name, c in order.items()])
    placed = numbered(curved, ["curve", *order], purpose="hilbert").withColumn("_shard", F.expr(f"(position * {shards}) div total_rows"))
    return placed.select("_row.*", "curve", F.expr(f"position - (_shard * total_rows + {shards - 1}) div {shards}").alias("slot"),
                         F.col("_shard").cast("int").alias("shard"))
