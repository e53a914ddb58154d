"""Compression of vectors to one byte a part, with exact nearest entries found by bit masks.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of that part's codebook.  A codebook keeps its entries sorted by
each coordinate, with a mask for every prefix of that order.  The distance
to any one entry is a first radius: whatever is nearer lies within it in each
coordinate, which is one range of each order.  The difference of two prefix masks is
that range as a set, and the sets of all coordinates are intersected word by word.
Only entries that remain are measured, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.llm.work import written

# Codes are one byte.  Components are kept within a range in which squared distances fit 64 bits.
ENTRIES, LARGEST = 256, 1 << 28
# Entries whose distance is tried for the first radius.
PIVOTS = 16
FIT = ("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


class SlicedEntries:
    """A codebook's entries (rows of whole numbers), sorted by each coordinate, with prefix masks."""

    def __init__(self, entries: np.ndarray) -> None:
        count, width = entries.shape
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        own = np.zeros((width, count, -(-count // 64)), np.uint64)
        for d in range(width):
            own[d, np.arange(count), order[:, d] // 64] = np.uint64(1) << (order[:, d] % 64).astype(np.uint64)
        self.prefixes = np.concatenate([np.zeros_like(own[:, :1]), np.bitwise_or.accumulate(own, axis=1)], axis=1)

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part the mask of entries within ``radius`` of it in every coordinate."""
        masks = np.full((len(parts), self.prefixes.shape[2]), ~np.uint64(0))
        for d, values in enumerate(self.sorted.T):
            low = np.searchsorted(values, parts[:, d] - radius, "left")
            high = np.searchsorted(values, parts[:, d] + radius, "right")
            masks &= self.prefixes[d, high] ^ self.prefixes[d, low]
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, ties to the lower number, and its squared distance."""
        first = np.min([((parts - e) ** 2).sum(axis=1) for e in self.entries[:: -(-len(self.entries) // PIVOTS)]], axis=0)
        radius = np.sqrt(first.astype(float)).astype(np.int64) + 1  # rounding must not make it too small
        masks = self.candidates(parts, radius).astype("<u8")
        rows, entry = np.nonzero(np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little"))
        distance = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, np.searchsorted(rows, np.arange(len(parts))))
        hits = np.flatnonzero(distance == least[rows])
        return entry[hits[np.unique(rows[hits], return_index=True)[1]]], least


def whole_vectors(vectors: DataFrame, parts: int, scale: int = 1024) -> tuple[DataFrame, int]:
    """Written rows with a column ``v``, floor(``scale`` * x) of each component x, and the width of a part.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Rows whose id or vector is null,
    whose vector is empty, holds null or non-finite components or has another length
    than most are left out.  If the length can't be divided by ``parts``, zeros
    follow each vector.  Components beyond 2**28 count as that.
    """
    value = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")
    whole = vectors.where("vec_id is not null and embedding is not null").where(FIT)
    lengths = whole.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else parts
    width = -(-length // parts)
    padding = F.array_repeat(F.lit(0), width * parts - length)
    whole = whole.where(F.size("embedding") == length).withColumn("v", F.concat(F.transform("embedding", value), padding))
    return written(whole.drop("embedding"), "code-vectors"), width


def _cut(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as an array of part, row and position."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), parts, width).transpose(1, 0, 2)


def learn_codebooks(whole: DataFrame, parts: int, width: int, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, position) for ``whole_vectors``.

    They start as the parts of the vectors with the smallest ids.  Each round replaces
    every entry by the mean, rounded down, of the parts nearest to it; an entry without
    parts stays.  Tasks send a sum for each entry, so what is shuffled and
    collected does not grow with the number of vectors.
    """
    first = whole.orderBy("vec_id", "v").limit(ENTRIES).select("v").toArrow()["v"].combine_chunks()
    books = _cut(first, parts, width).copy()
    sums = [f"sum{i}" for i in range(width)]

    def gather(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
        entries = [SlicedEntries(b) for b in books]
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for part, rows in enumerate(_cut(batch.column(0), parts, width) if batch.num_rows else []):
                np.add.at(total[part], entries[part].nearest(rows)[0], np.hstack([np.ones((len(rows), 1), np.int64), rows]))
        part, entry = np.nonzero(total[:, :, 0])
        columns = [part, entry, *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "n", *sums])

    schema = ", ".join(f"{c} long" for c in ("part", "entry", "n", *sums))
    for _ in range(rounds if books.size else 0):
        found = whole.select("v").mapInArrow(lambda batches, now=books: gather(batches, now), schema)
        found = found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *sums)]).toArrow()
        at = found["part"].to_numpy(), found["entry"].to_numpy()
        books = books.copy()
        books[at] = np.stack([found[c].to_numpy() for c in sums], axis=1) // found["n"].to_numpy()[:, None]
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``whole`` with ``code``, one byte a part, and ``error``, the squared distance to what it stands for, for ``v``."""
    parts, _, width = books.shape
    kept = [c for c in whole.columns if c not in ("v", "code", "error")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [SlicedEntries(b) for b in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [entries[p].nearest(rows) for p, rows in enumerate(_cut(batch.column(len(kept)), parts, width))]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(e for _, e in found))],
                [*kept, "code", "error"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.select(*kept).schema)
    return whole.select(*kept, "v").mapInArrow(find, f"{types}, code binary, error long")


def decoded(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector of whole numbers that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, code)])


def compress(vectors: DataFrame, parts: int = 4, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all ``vectors`` and encode each (see ``whole_vectors``, ``encode``); repeated rows stay."""
    whole, width = whole_vectors(vectors, parts)
    books = learn_codebooks(whole, parts, width, rounds)
    return encode(whole, books), books
