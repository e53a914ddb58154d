"""Ranked lexical search with blocked posting lists and exact bounds.

Documents are searched in shards that fit a task.  A shard keeps, for every
term that is asked for, the list of its documents, clustered by how similar they
are.  Each block of a list has a summary: the largest weight that any of its
documents gives each term.  The summary's own score is a bound, so a block is
left out only if none of its documents can reach a query's kth score so far.
A task keeps that score from shard to shard.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.llm.work import written

# Digits, letters and all characters beyond ASCII make terms; A-Z count as lower case.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# Terms of the queries that one pass over the documents answers, at least one query.
PASS_TERMS = 1_000_000
# Postings in a shard; documents in a block, on average; numbers that describe a document when lists are clustered.
SHARD_POSTINGS, BLOCK_DOCS, SKETCH = 250_000, 32, 8


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class Best:
    """The ``k`` highest scores above 0 of a query so far, ties to the smaller document."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document must reach this to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[some]]), np.concatenate([self.ids, ids[some]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


class Shard:
    """Documents as weighted terms, each with one at least; ``starts`` says where each one's terms begin, and the end."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int) -> None:
        self.ids, self.starts, self.terms, self.weights, self.size = ids, starts, terms, weights, size
        by_term = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), np.diff(starts))[by_term]
        self.lists = np.searchsorted(terms[by_term], np.arange(size + 1))
        self.most = np.zeros(size, np.int64)
        np.maximum.at(self.most, terms, weights)
        directions = np.random.default_rng(size).standard_normal((size, SKETCH), np.float32)
        sketch = np.add.reduceat(directions[terms] * weights[:, None].astype(np.float32), starts[:-1])
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.blocked: dict = {}

    def postings(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all terms of ``docs``, and where each document's begin among them."""
        lengths = self.starts[docs + 1] - self.starts[docs]
        begins = np.cumsum(lengths) - lengths
        return np.arange(lengths.sum()) + np.repeat(self.starts[docs] - begins, lengths), begins

    def blocks(self, term: int) -> tuple[np.ndarray, ...]:
        """A term's documents block by block, where blocks begin and end, and the blocks' summaries."""
        if term not in self.blocked:
            docs = self.holders[self.lists[term] : self.lists[term + 1]]
            block = (self.sketch[docs] @ self.sketch[docs[::BLOCK_DOCS]].T).argmax(axis=1)
            together = np.argsort(block, kind="stable")
            docs = docs[together]
            _, firsts, sizes = np.unique(block[together], return_index=True, return_counts=True)
            at, begins = self.postings(docs)
            owner = np.repeat(np.repeat(np.arange(len(firsts)), sizes), np.diff(begins, append=len(at)))
            key = owner * self.size + self.terms[at]
            order = np.argsort(key)
            key = key[order]
            new = np.flatnonzero(np.diff(key, prepend=-1))
            highest, key = np.maximum.reduceat(self.weights[at[order]], new), key[new]
            ends = np.searchsorted(key, np.arange(len(firsts)) * self.size)
            self.blocked[term] = docs, np.append(firsts, len(docs)), key % self.size, highest, ends
        return self.blocked[term]

    def search(self, asked: np.ndarray, repeats: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document that can be among them for a query of terms ``asked``."""
        query, seen = np.zeros(self.size, np.int64), np.zeros(len(self.ids), bool)
        query[asked] = repeats
        most = repeats * self.most[asked]
        order = np.argsort(-most)
        # Documents that no earlier list holds have no more than what the other terms can give.
        for term, rest in zip(asked[order], np.cumsum(most[order][::-1])[::-1]):
            if rest < best.least:
                break
            docs, firsts, held, highest, begins = self.blocks(term)
            bounds = np.add.reduceat(query[held] * highest, begins)
            ranked, low, step = np.argsort(-bounds), 0, 4
            while low < len(ranked) and bounds[ranked[low]] >= best.least:
                chosen = ranked[low : low + step]
                low, step = low + step, step * 2
                own = np.concatenate([docs[firsts[b] : firsts[b + 1]] for b in chosen if bounds[b] >= best.least])
                own = own[~seen[own]]
                seen[own] = True
                if len(own):
                    at, starts = self.postings(own)
                    best.add(np.add.reduceat(query[self.terms[at]] * self.weights[at], starts), self.ids[own])


def _passes(queries: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """Queries in lists that together have about ``PASS_TERMS`` terms."""
    one = queries.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    held, size = [], 0
    for item_id, text in one.orderBy("item_id").toLocalIterator():
        counts = Counter(terms(text))
        if held and size + len(counts) > PASS_TERMS:
            yield held
            held, size = [], 0
        if counts:
            held.append((item_id, counts))
            size += len(counts)
    if held:
        yield held


def _answers(docs: DataFrame, asked: list[tuple[int, Counter]], k: int) -> DataFrame:
    spark = docs.sparkSession
    names = sorted(set().union(*(counts for _, counts in asked)))
    # Numbers begin at 1, so that a term nobody asks for can be told by its missing number.
    known = spark.sparkContext.broadcast({name: i for i, name in enumerate(names, 1)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = known.value.get, np.zeros(len(known.value), np.int64)
        documents = length = 0

        def rows(ids: list, sizes: list, found: list, documents: list) -> pa.RecordBatch:
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            values = [np.fromiter((x for f in found for x in side(f)), np.int64) for side in (dict.keys, dict.values)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(offsets, v) for v in values),
                 pa.array(documents, pa.int64())], ["doc_id", "n", "terms", "counts", "documents"])

        for batch in batches:
            ids, sizes, found = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = terms(text.as_py())
                documents, length = documents + bool(words), length + len(words)
                if counts := Counter(filter(None, map(number, words))):
                    held[np.fromiter(counts, np.int64) - 1] += 1
                    ids.append(doc_id)
                    sizes.append(len(words))
                    found.append(counts)
            yield rows(ids, sizes, found, [None] * len(ids))
        # What the task adds to the statistics of all documents.
        some = np.flatnonzero(held)
        yield rows([None], [length], [dict(zip(some + 1, held[some]))], [documents])

    postings = written(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<long>, counts array<long>, documents long"), "lexical-postings")
    summed = postings.where("documents is not null")
    documents, length = summed.agg(F.sum("documents"), F.sum("n")).first()
    holding = summed.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(
        F.sum("t.counts").alias("held")).toArrow()
    rarity = np.zeros(len(names) + 1, np.int64)
    for term, held in zip(holding["terms"].to_pylist(), holding["held"].to_pylist()):
        rarity[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    number = known.value
    queries = [(item_id, np.array([number[t] for t in counts]), np.array(list(counts.values()))) for item_id, counts in asked]
    sent = spark.sparkContext.broadcast((rarity, queries))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, queries = sent.value
        best, held = [Best(k) for _ in queries], []

        def search() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            lists, size = table["terms"].combine_chunks(), table["n"].to_pylist()
            sizes = np.diff(lists.offsets.to_numpy())
            term, tf = lists.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy()
            # Python's own whole numbers can't overflow.
            longer = np.repeat([75 + 25 * n * documents // length for n in size], sizes)
            weights = rarity[term] * (1_000_000_000 * tf // (1000 * tf + 12 * longer))
            shard = Shard(table["doc_id"].to_numpy(), np.append(0, np.cumsum(sizes)), term, weights, len(rarity))
            for (_, asked, repeats), so_far in zip(queries, best):
                shard.search(asked, repeats, so_far)

        waiting = 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                waiting += len(batch.column(2).flatten())
            if waiting > SHARD_POSTINGS:
                search()
                held, waiting = [], 0
        if held:
            search()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([q[0] for q in queries], [len(b.ids) for b in best]), pa.int64()),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            ["item_id", "doc_id", "score"])

    return postings.where("documents is null").select("doc_id", "n", "terms", "counts").mapInArrow(
        find, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` documents with the highest scores above 0, exactly.

    ``docs`` needs ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``.  Terms
    count more the rarer they are, and less the longer a document is and the more often it
    repeats them; a query's repeats count.  Returns ``item_id``, ``rank`` (from 1), ``doc_id``
    and ``score``; ties go to the smaller doc_id.  Null and empty texts have no
    terms, so such documents are never found and such queries have no rows.  Rows without an id are
    left out; repeated documents rank each, and of queries that share an id the smaller text counts.

    Queries are answered in passes of about ``PASS_TERMS`` terms, so what tasks hold of them is
    bounded.  Each task returns at most ``k`` rows for each query.
    """
    found = None
    for asked in _passes(queries):
        answers = _answers(docs, asked, k)
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
