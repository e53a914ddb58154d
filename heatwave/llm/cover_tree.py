"""Exact top-k search by inner product with two cover trees, one of queries and one of data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.llm.work import written

# Vectors in a block, which one task indexes; cells that blocks are cut from.
BLOCK_ROWS, CELLS = 16_384, 256
# Vectors for each centre of a tree's finest level, on average at least; vectors compared at a time.
LEAF_ROWS, STEP_ROWS = 64, 256


def most(product: np.ndarray, norm: np.ndarray, radius: np.ndarray, other_norm: np.ndarray, other_radius: np.ndarray) -> np.ndarray:
    """No inner product between vectors within the radii of two centres is larger, rounding included."""
    reach = norm * other_radius + other_norm * radius + radius * other_radius
    return product + reach + 1e-11 * (norm * other_norm + reach) + 1e-3


class Node:
    """Vectors within ``radius`` of the vector at ``row``; a leaf or split among ``children``."""

    def __init__(self, vectors: np.ndarray, row: int, rows: np.ndarray, children: list[Node]) -> None:
        self.row, self.rows, self.children = row, np.sort(rows), children
        self.centre = vectors[row]
        self.norm = float(np.linalg.norm(self.centre))
        self.radius = float(np.linalg.norm(vectors[self.rows] - self.centre, axis=1).max())

    def most(self, other: Node) -> float:
        return float(most(self.centre @ other.centre, self.norm, self.radius, other.norm, other.radius))


def cover_tree(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> Node:
    """A cover tree whose levels halve their reach.

    Centres are picked farthest first.  Once every vector lies within half the reach
    of one, they are the next level: they lie farther apart than that, and the
    centres of coarser levels are among them.  Levels end before they have more than
    one centre for ``leaf_rows`` vectors; vectors below the last one are leaves.
    """
    nearest, owner = np.linalg.norm(vectors - vectors[0], axis=1), np.zeros(len(vectors), np.int64)
    reach, count, levels = float(nearest.max()), 1, [owner.copy()]
    new = False
    while (far := float(nearest.max())) > 0:
        if far <= reach / 2:
            reach /= 2
            if new:
                levels.append(owner.copy())
                new = False
            continue
        if (count := count + 1) > len(vectors) / leaf_rows:
            break
        row = int(nearest.argmax())
        distance = np.linalg.norm(vectors - vectors[row], axis=1)
        closer = distance < nearest
        nearest[closer], owner[closer], new = distance[closer], row, True
    else:
        levels.append(owner)
    finest = levels.pop()
    order = np.argsort(finest, kind="stable")
    rows, starts = np.unique(finest[order], return_index=True)
    nodes = [Node(vectors, int(row), part, []) for row, part in zip(rows, np.split(order, starts[1:]))]
    for owner in reversed(levels):
        below = defaultdict(list)
        for node in nodes:
            below[int(owner[node.row])].append(node)
        nodes = [children[0] if len(children) == 1 else Node(vectors, row, np.concatenate([c.rows for c in children]), children)
                 for row, children in below.items()]
    return nodes[0]


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int,
           leaf_rows: int = LEAF_ROWS, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (-1: none) of each query's ``k`` best rows, ties to the smaller id, own id left out.

    All must hold whole numbers, so products are exact.  ``data_ids`` ascend.  Rows that score
    below a query's ``least`` may be left out.
    """
    none = -np.inf
    scores, ids = np.full((len(queries), k), none), np.full((len(queries), k), -1, np.int64)
    worst = np.full(len(queries), none) if least is None else least.copy()

    def compare(q: np.ndarray, d: np.ndarray) -> None:
        found = queries[q] @ data[d].T
        found[query_ids[q][:, None] == data_ids[d]] = none
        best = np.argsort(-found, axis=1, kind="stable")[:, :k]
        found, near = np.take_along_axis(found, best, 1), data_ids[d][best]
        found, near = np.hstack([scores[q], found]), np.hstack([ids[q], near])
        order = np.lexsort((near, -found), axis=1)[:, :k]
        scores[q], ids[q] = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        worst[q] = np.maximum(worst[q], scores[q, -1])

    def visit(q: Node, d: Node) -> None:
        # The group's worst kth score: no pair below it can matter to any of its queries.
        if q.most(d) < worst[q.rows].min():
            return
        if q.children and (not d.children or q.radius >= d.radius):
            for child in q.children:
                visit(child, d)
        elif d.children:
            for child in sorted(d.children, key=lambda c: -float(q.centre @ c.centre)):
                visit(q, child)
        else:
            for i in range(0, len(q.rows), STEP_ROWS):
                for j in range(0, len(d.rows), STEP_ROWS):
                    compare(q.rows[i:i + STEP_ROWS], d.rows[j:j + STEP_ROWS])

    if len(queries) and len(data):
        visit(cover_tree(queries, leaf_rows), cover_tree(data, leaf_rows))
    ids[scores == none] = -1
    return scores, ids


def within_reach(queries: np.ndarray, least: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each query and each cell, whether the cell may hold a vector that scores ``least`` or more."""
    norms, others = np.linalg.norm(queries, axis=1)[:, None], np.linalg.norm(centres, axis=1)
    return most(queries @ centres.T, norms, np.zeros_like(norms), others, radii) >= least[:, None]


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width).astype(float)


def nearest_rows(vectors: DataFrame, query: str, k: int = 10, scale: int = 1024, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each query's ``k`` rows with the highest inner product, exactly.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``query`` is the SQL condition
    that makes a row a query.  A component x counts as floor(``scale`` * x).
    Rows whose id or vector is null, whose vector is empty or holds null or
    non-finite components, or has another length than most take no part.  Equal rows count once.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller vec_id.

    Rows go to the nearest of up to 256 drawn centres, and cells with many rows are
    cut further, so a block is compact and fits a task whatever the data looks
    like.  Each query first meets the block that promises most.  Its kth score there
    rules out all cells whose radius can't reach it, so it is sent only to the blocks
    that are left.  A task indexes its queries and its block, and only k rows per
    query and block go on.
    """
    spark = vectors.sparkSession
    fit = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = vectors.where("vec_id is not null").where(fit).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))
    widths = whole.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1
    whole = whole.where(F.size("v") == width).distinct()
    drawn = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CELLS).select("v").toArrow()
    centres = _matrix(drawn["v"], width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            cell = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
            away = np.linalg.norm(rows - centres[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int64()), pa.array(away)], ["vec_id", "v", "cell", "away"])

    placed = written(whole.mapInArrow(assign, "vec_id long, v array<long>, cell long, away double"), "nearest-cells")
    # Small cells share a block with their neighbours in the list; large ones are dealt over several.
    block, filled, firsts, counts = 0, 0, [], []
    sizes, radii = np.zeros(len(centres), np.int64), np.zeros(len(centres))
    for cell, size, radius in placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("away")).collect():
        sizes[cell], radii[cell] = size, radius
    for size in sizes.tolist():
        if filled and filled + size > block_rows:
            block, filled = block + 1, 0
        firsts.append(block)
        counts.append(-(-size // block_rows) or 1)
        filled += size
        if counts[-1] > 1:
            block, filled = block + counts[-1], 0
    cells = F.broadcast(spark.createDataFrame(list(zip(range(len(firsts)), firsts, counts)), "cell long, first long, parts long"))
    runs = F.broadcast(cells.groupBy("first").agg(F.max("parts").alias("parts")))
    data = placed.join(cells, "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("block"), "vec_id", "v")
    starts = np.array(firsts, np.int64)

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Cells with k rows or fewer may not fill a query's list.
            products = np.where(sizes > k, _matrix(batch.column(1), width) @ centres.T, -np.inf)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts[products.argmax(axis=1)])], ["query_id", "q", "first"])

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = batch.column(3).to_numpy(zero_copy_only=False)
            near = within_reach(_matrix(batch.column(1), width), least, centres, radii)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([np.unique(starts[row]) for row in near], pa.list_(pa.int64()))],
                ["query_id", "q", "home", "least", "firsts"])

    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by("vec_id")
        ids = asked["query_id"].to_numpy()
        scores, near = search(_matrix(asked["q"], width), ids, _matrix(held["v"], width), held["vec_id"].to_numpy(), k,
                              least=asked["least"].to_numpy())
        there = np.isfinite(scores.ravel())
        return pa.table({"query_id": np.repeat(ids, k)[there], "vec_id": near.ravel()[there],
                         "score": scores.ravel()[there].astype(np.int64)})

    def meet(asked: DataFrame) -> DataFrame:
        """Search each query's ``block``; where many queries meet, they share out over several tasks."""
        teams = asked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("teams"))
        asked = asked.join(teams, "block").withColumn("team", F.pmod(F.xxhash64("query_id", "block"), "teams"))
        held = data.join(teams, "block").withColumn("team", F.explode(F.sequence(F.lit(0).cast("long"), F.col("teams") - 1)))
        return asked.select("block", "team", "query_id", "q", "least").groupBy("block", "team").cogroup(
            held.select("block", "team", "vec_id", "v").groupBy("block", "team")).applyInArrow(
                find, "query_id long, vec_id long, score long")

    nothing = F.lit(float("-inf"))
    asked = placed.where(query).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    asked = asked.mapInArrow(promising, "query_id long, q array<long>, first long").join(runs, "first").select(
        "query_id", "q", (F.col("first") + F.pmod(F.xxhash64("query_id"), "parts")).alias("home"))
    best = written(meet(asked.select(F.col("home").alias("block"), "query_id", "q", nothing.alias("least"))), "nearest-first")
    known = best.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score").cast("double")).alias("least"))
    others = (asked.join(known, "query_id", "left").withColumn("least", F.coalesce("least", nothing))
              .mapInArrow(left, "query_id long, q array<long>, home long, least double, firsts array<long>")
              .withColumn("first", F.explode("firsts")).join(runs, "first")
              .withColumn("block", F.explode(F.expr("sequence(first, first + parts - 1)"))).where("block <> home"))
    # Written, as its rows are counted before they are sent.
    others = written(others.select("block", "query_id", "q", "least"), "nearest-left")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.unionByName(meet(others)).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
