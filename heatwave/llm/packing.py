"""Packing of documents into training sequences as a cutting-stock problem."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.llm.encoders import IdEncoder, loaded, steps
from heatwave.llm.work import numbered, written


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Encode documents and cut them every ``length`` ids.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    Each document ends with ``end_id``, so null and empty texts have one id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(IdEncoder, tokenizer, 4)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for texts in steps(x.as_py() for x in batch.column(1)):
                rows = []
                for ids in encoder.encode(texts):
                    ids += end
                    rows += [(doc_ids[at], i // 4, len(p := ids[i : i + 4 * length]) // 4, len(ids) // 4, p)
                             for i in range(0, len(ids), 4 * length)]
                    at += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int, unit: int = 1) -> tuple[float, np.ndarray]:
    """Unbounded knapsack by dynamic programming: most value of ``sizes`` in ``room``, and how many of each.

    Room is counted in units.  Pieces are also taken two, four, ... and ``unit`` at once, which
    rounds their sum up and not each of them: ``unit`` pieces of a length fill whole units exactly.
    """
    together = np.repeat([1 << i for i in range(unit.bit_length())], len(sizes))
    of = np.tile(np.arange(len(sizes)), len(together) // max(1, len(sizes)))
    taken = -(-together * sizes[of] // unit)
    order = np.argsort(taken, kind="stable")
    together, of, taken = together[order], of[order], taken[order]
    gains, room = together * values[of], room // unit
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    ends = np.searchsorted(taken, np.arange(room + 1), "right")
    for space in range(1, room + 1):
        best[space] = best[space - 1]
        if fits := ends[space]:
            gain = gains[:fits] + best[space - taken[:fits]]
            pick = int(gain.argmax())
            if gain[pick] > best[space] + 1e-12:
                best[space], last[space] = gain[pick], pick
    counts, space = np.zeros(len(sizes), int), room
    while space > 0:
        if last[space] < 0:
            space -= 1
        else:
            counts[of[last[space]]] += together[last[space]]
            space -= taken[last[space]]
    return float(best[room]), counts


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, unit: int = 1, gap: float = 0.002) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that ``demand`` pieces of ``sizes`` fill few bins of ``room``.

    The linear program starts with one pattern per size.  Its prices set the
    values of a knapsack, and the best knapsack (see ``best_pattern`` for ``unit``) enters as a new
    pattern.  Prices are drawn toward those that proved the best bound so far, since a program's
    own prices swing widely.  It ends once the bins are within ``gap`` of the
    least that such patterns need.  Uses are rounded down, and the pieces left over,
    at most a few for each pattern, go largest first into the fullest bin with room.
    """
    n = len(sizes)
    patterns = [np.eye(n, dtype=int)[i] * (room // sizes[i]) for i in range(n)]
    inverse = np.diag([1.0 / (room // s) for s in sizes]) if n else np.zeros((0, 0))
    uses = inverse @ demand.astype(float)
    least, anchor = 0.0, inverse.sum(axis=0)
    for _ in range(30 * n):
        prices, bins_now = inverse.sum(axis=0), uses.sum()
        for drawn in (0.8 * anchor + 0.2 * prices, prices):
            value, entering = best_pattern(drawn, sizes, room, unit)
            bound = float(drawn @ demand) / max(value, 1.0)
            if bound > least:
                least, anchor = bound, drawn / max(value, 1.0)
            if prices @ entering > 1 + 1e-7:
                break
        else:
            break
        if bins_now <= least * (1 + gap):
            break
        change = inverse @ entering
        ratio = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        uses = np.maximum(uses - step * change, 0)
        uses[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        patterns[out] = entering
    left, plan = demand.astype(int).copy(), []
    for pattern, use in zip(patterns, np.floor(uses + 1e-6).astype(int)):
        held = pattern > 0
        use = min([use, *(left[held] // pattern[held])])
        if use > 0:
            plan.append((pattern, int(use)))
            left -= use * pattern
    bins: list[np.ndarray] = []
    free = np.zeros(0, int)
    for i in range(n - 1, -1, -1):
        for _ in range(left[i]):
            open_bins = np.where(free >= sizes[i], free, room + 1)
            at = int(open_bins.argmin()) if len(free) else 0
            if not len(free) or open_bins[at] > room:
                at, free = len(free), np.append(free, room)
                bins.append(np.zeros(n, int))
            bins[at][i] += 1
            free[at] -= sizes[i]
    return plan + [(b, 1) for b in bins]


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """Place ``pieces`` (``doc_id``, ``start``, ``length``) into sequences of at most ``length`` tokens.

    Lengths up to 64 are planned as they are, up to 128 in steps of two, up to 256 of four,
    and beyond of eight, so rounding costs less than a 64th of any piece while the histogram that goes
    to the driver has a few hundred rows however large the corpus is.  Its patterns say which
    ranks of a length class go to which sequence; pieces are ranked in their class by document.

    Returns the rows with ``sequence_id`` and ``offset``, the piece's place in its sequence, without
    gaps.  Repeated rows are packed each; an empty table gives no rows.
    """
    unit = math.gcd(length, 8)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    size = F.ceil(F.col("length") / unit) * unit
    for step in (s for s in (4, 2, 1) if s < unit):
        size = F.when(F.col("length") <= 64 * step, F.ceil(F.col("length") / step) * step).otherwise(size)
    rows = pieces.select(F.struct(*kept).alias("_row"), "doc_id", "start", "length", size.cast("int").alias("_class"))
    ranked = numbered(rows, ["_class", "doc_id", "start"], purpose="pack-ranks").select("_row", "length", "_class", "position")
    histogram = sorted(tuple(r) for r in ranked.groupBy("_class").agg(F.count(F.lit(1)), F.min("position")).collect())
    sizes = np.array([h[0] for h in histogram], int)
    demand = np.array([h[1] for h in histogram], int)
    taken, sequence, places = [int(h[2]) for h in histogram], 0, []
    for pattern, uses in cutting_patterns(sizes, demand, length, unit):
        item = 0
        for i in np.flatnonzero(pattern)[::-1]:
            # The class's next pieces: the first of every use of the pattern, then the second of every use, ...
            places.append((int(sizes[i]), taken[i], taken[i] + uses * int(pattern[i]), uses, sequence, item))
            taken[i] += uses * int(pattern[i])
            item += int(pattern[i])
        sequence += uses
    table = pieces.sparkSession.createDataFrame(
        places, "_class int, _from long, _to long, _uses long, _sequence long, _item long")
    placed = ranked.join(F.broadcast(table), "_class").where("position >= _from and position < _to")
    placed = placed.withColumn("sequence_id", F.expr("_sequence + (position - _from) % _uses")).withColumn(
        "_item", F.expr("_item + (position - _from) div _uses"))
    before = Window.partitionBy("sequence_id").orderBy("_item").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("_row.*", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """The written pieces of ``docs`` (``doc_id``, ``text``; see ``token_pieces``), ready for ``pack``."""
    return written(token_pieces(docs, tokenizer, end_id, length), "pack-pieces", "zstd")


def packed_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``length`` and ``ids`` of its pieces, end to end."""
    joined = pieces.select("doc_id", "start", "ids").join(placed, ["doc_id", "start"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = joined.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("_parts"))
    return whole.select("sequence_id", "length", F.expr(
        "aggregate(_parts, cast('' as binary), (all, part) -> all || part.ids)").alias("ids"))
