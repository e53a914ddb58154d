"""Near-duplicate groups, lexical ranking and vector codes against plain versions of the same rules."""

import math
import re
from collections import Counter

import numpy as np

from heatwave.llm import lexical, slice_codes, super_minhash
from heatwave.sources.tables import read_table


def runs(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, size, num, den):
    """doc_id -> smallest doc_id that links reach, comparing every two documents."""
    sets, least = {i: runs(t, size) for i, t in texts.items()}, {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in texts}


def test_groups_equal_all_pairs(spark, docs, texts, monkeypatch):
    rng = np.random.default_rng(4)
    base = [" ".join(rng.choice(["sun", "rain", "wind", "snow", "fog", "hail"], 80)) for _ in range(12)]
    for i in range(150):  # copies with up to ten changed words, some of them in chains
        words = base[i % 12].split()
        for at in rng.choice(80, i % 4, replace=False):
            words[at] = f"word{i}"
        texts = texts | {1000 + i: " ".join(words)}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, band int").repartition(5)
    want = components(texts, 5, 85, 100)
    for step, listed in ((super_minhash.STEP_TOKENS, super_minhash.LIST_TEXTS), (800, 3)):  # then with many tiles and long lists
        monkeypatch.setattr(super_minhash, "STEP_TOKENS", step)
        monkeypatch.setattr(super_minhash, "LIST_TEXTS", listed)
        found = super_minhash.distinct_documents(table, 5, 85, 100).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want and len(found) == len(want)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    twice = super_minhash.distinct_documents(docs.unionByName(docs).union(docs.limit(1).selectExpr("null", *docs.columns[1:])))
    assert twice.count() == 2 * docs.count()
    assert super_minhash.distinct_documents(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (1, 7, 300, 9000):
        tokens = rng.integers(0, 1 << 63, size * 2).astype(np.uint64)
        a, b = super_minhash.signatures([tokens[: int(size * 1.5)], tokens[size // 2 :]])
        assert len({*(a >> super_minhash.FRACTION).tolist()}) <= super_minhash.PLACES and (a < 240 << 48).all()
        want = len(set(tokens[: int(size * 1.5)]) & set(tokens[size // 2 :])) / (2 * size)
        assert abs((a == b).mean() - want) < 0.15


def ranking(texts, items, k):
    """Scores every document for every item."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(words(t))) for i, t in texts]
    n_docs, total, df = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // total
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t in words(text) if c[t]), i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scored if s[0] < 0)[:k], 1)]
    return rows


def test_ranking_equals_scoring_everything(spark, data_dir, docs, texts, monkeypatch):
    monkeypatch.setattr(lexical, "SHARD_POSTINGS", 5_000)
    monkeypatch.setattr(lexical, "PASS_TERMS", 300)
    root = f"{data_dir}/sf0.001"
    some, items = read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark")
    rows, asked = [(r.doc_id, r.text) for r in some.collect()], [(r.item_id, r.text) for r in items.collect()]
    assert sorted(map(tuple, lexical.ranked_documents(some.repartition(3), items).collect())) == ranking(rows, sorted(asked), 20)
    odd = spark.createDataFrame([(1, "ONE one c é13"), (2, None), (3, " -. "), (4, "missing"), (None, "one")], "item_id long, text string")
    twice = docs.unionByName(docs)
    found = sorted(map(tuple, lexical.ranked_documents(twice, odd, 4).collect()))
    assert found == ranking([*texts.items()] * 2, [(1, "ONE one c é13")], 4)
    assert lexical.ranked_documents(docs.limit(0), odd).count() == 0 == lexical.ranked_documents(docs, odd.limit(0)).count()


def plain_codes(vectors, parts, entries):
    whole = np.floor(vectors * 1024).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].copy()
    for final in range(5):
        distance = ((whole[:, None] - books[None]) ** 2).sum(axis=3)
        codes = distance.argmin(axis=1)
        if final < 4:
            for p in range(parts):
                for e in range(len(books)):
                    if (codes[:, p] == e).any():
                        books[e, p] = whole[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return codes, distance.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)


def test_codes_equal_measuring_every_entry(spark):
    rng = np.random.default_rng(2)
    for count in (700, 90):
        vectors = np.round(rng.normal(size=(count, 12)), 1).astype(np.float32)  # coarse, so that there are ties
        odd = [(5000, None), (5001, [1.0, None] + [0.0] * 10), (5002, [float("nan")] * 12), (5003, [float("-inf")] * 12), (5004, []),
               (5005, [1.0]), (None, [1.0] * 12)]
        rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)] + [(*r, 1) for r in odd]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, error int").repartition(4)
        found, books = slice_codes.compress(table)
        codes, errors, want = plain_codes(vectors.astype(float), 4, 256)
        assert np.array_equal(books, want)
        assert sorted((r.vec_id, list(r.code), r.error) for r in found.collect()) == [
            (i, c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))]
        assert len(slice_codes.decoded(bytes(codes[0].tolist()), books)) == 12
    assert slice_codes.compress(table.limit(0))[0].count() == 0
    huge = spark.createDataFrame([(1, [3e38, -3e38, 1.0]), (1, [3e38, -3e38, 1.0])], "vec_id long, embedding array<double>")
    assert [r.error for r in slice_codes.compress(huge)[0].collect()] == [0, 0]
