"""Jaccard similarity join of documents on word n-grams, by token-combination prefixes.

Two sets can only be as similar as asked if few tokens of one are missing in
the other.  So it is enough to index a prefix of each set, rarest tokens first,
that is longer than what may be missing.  Frequent tokens would put
unrelated documents together, so they are indexed as pairs: each class of
frequent tokens then covers one token less than it has in the prefix, and
the prefix is extended by as many.  Pairs of documents are never listed.
Candidates are held together by a few links, ruled out early by how their tokens
spread over bins, and verified group by group on their whole sets: every two
sets of a group are compared, and links are counted where they are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwave.llm.work import linked_groups, written

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
               np.uint64)
# Tokens that a task gathers before it counts them, and that one verification task compares at a time.
STEP_TOKENS = 2_000_000
# Texts in a tile, at most on average, and overlaps that are held at a time.
STEP_TEXTS, STEP_OVERLAPS = 1 << 14, 1 << 21
# A token in at least so many documents is frequent.  At most FREQUENT_TOKENS, the most
# frequent ones, are sent to the executors.  Neither changes the result: any choice
# of frequent tokens finds every link.
FREQUENT_FROM, FREQUENT_TOKENS = 32, 500_000
# Rows, at most, in the list that keeps documents without candidates out of the last join.
MEMBER_SLOTS = 1 << 19
# Texts that share a signature and are compared early at a time; longer lists are cut into parts, which are compared after.
LIST_MEMBERS = 1024


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX[0]
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct runs of ``size`` words as sorted 64-bit hashes; fewer words are one run, none give no run."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * MIX[1] + mixed(hashes[i : len(words) - size + 1 + i])
    return np.unique(mixed(runs))


def content_key(tokens: np.ndarray) -> int:
    """One number for the whole set, so equal sets are handled once."""
    from xxhash import xxh3_64_intdigest

    return int(np.uint64(xxh3_64_intdigest(tokens.tobytes())).view(np.int64))


def spread(tokens: np.ndarray) -> np.ndarray:
    """How many tokens fall in each bin, two bins a byte; two to four tokens a bin, as fuller bins look alike in unrelated sets."""
    bins = 1 << max(5, int(len(tokens) // 4).bit_length())
    while (counts := np.bincount((tokens & np.uint64(bins - 1)).astype(np.int64), minlength=bins)).max() > 15:
        bins *= 2
    return (counts[:bins // 2] | counts[bins // 2:] << 4).astype(np.uint8)


def unpacked(packed: bytes) -> np.ndarray:
    pairs = np.frombuffer(packed, np.uint8)
    return np.concatenate([pairs & 15, pairs >> 4])


def folded(counts: np.ndarray, bins: int) -> np.ndarray:
    return counts.reshape(-1, bins).sum(axis=0, dtype=np.int32)


def signatures(tokens: np.ndarray, ranks: np.ndarray, num: int, den: int) -> np.ndarray:
    """Hashes that two sets share if their similarity is at least ``num / den``.

    ``ranks``: 0 for rare tokens, else the place among frequent ones, rarest first.
    """
    n = len(tokens)
    needed = n - -(-num * n // den) + 1
    rare = tokens[ranks == 0]
    if len(rare) >= needed:
        return rare[:needed]
    order = np.argsort(ranks, kind="stable")[len(rare):]
    frequent, found = tokens[order], [rare]
    # Both sets must use the same classes, and sizes of partners may fall into the next power of two.
    for power in range(max(1, -(-num * n // den)).bit_length(), (n * den // num).bit_length() + 1):
        classes = (frequent >> np.uint64(40)) & np.uint64(max(1, (1 << power) // 32) - 1)
        again = np.ones(len(frequent), bool)
        again[np.unique(classes, return_index=True)[1]] = False
        if again.sum() < needed - len(rare):  # similar sets may share too few tokens for a pair
            found.append(frequent[:needed - len(rare)])
        end = int(np.searchsorted(np.cumsum(again), needed - len(rare))) + 1
        by_class = np.argsort(classes[:end], kind="stable")
        tokens_in, classes_in = frequent[:end][by_class], classes[:end][by_class]
        for lag in range(1, end):
            same = classes_in[lag:] == classes_in[:-lag]
            if not same.any():
                break
            a, b = tokens_in[lag:][same], tokens_in[:-lag][same]
            found.append(mixed(np.minimum(a, b) * MIX[2] + np.maximum(a, b) * MIX[3] + np.uint64(power)))
    return np.concatenate(found)


def linked(sizes: np.ndarray, others: np.ndarray, size: int, num: int, den: int) -> np.ndarray:
    """Which overlaps ``others`` with a set of ``size`` reach the similarity."""
    return den * others >= num * (sizes + size - others)


def early_links(counts: list[np.ndarray], low: np.ndarray, high: np.ndarray, num: int, den: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that hold together all rows whose similarity may reach ``num / den``, and the first row of each one's group.

    A row stands for one set or several: ``counts`` says how many tokens they have in each
    bin at most, ``low`` and ``high`` how many in all.
    """
    lengths, levels = np.array([len(c) for c in counts]), {}

    def level(bins: int) -> tuple[np.ndarray, np.ndarray]:
        if bins not in levels:
            fine = lengths >= bins
            levels[bins] = np.cumsum(fine) - 1, np.array([folded(counts[i], bins) for i in np.flatnonzero(fine)])
        return levels[bins]

    links, group, left, reached = [], np.arange(len(counts)), np.arange(len(counts)), []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
            continue
        at = reached.pop()
        # Sets of very different size are never similar; the rest have nearly the same number of bins.
        hit = (den * high[left] >= num * low[at]) & (den * high[at] >= num * low[left])
        if hit.any():
            place, rows = level(int(min(lengths[at], lengths[left[hit]].min())))
            shared = np.minimum(rows[place[left[hit]]], rows[place[at]]).sum(axis=1, dtype=np.int64)
            hit[hit] = linked(low[left[hit]], shared, low[at], num, den)
        near = left[hit]
        links += [(at, int(i)) for i in near]
        group[near] = group[at]
        reached += near.tolist()
        left = left[~hit]
    return links, group


def overlaps(sets: list[np.ndarray], split: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Blocks of the numbers of tokens that sets share, as (first row, first column, block).

    With ``split``, rows are the sets before it and columns the others.  With 0, the
    blocks cover every two sets, and columns begin at the first row.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets])
    _, ids, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(count), sizes)
    # Tokens of many sets are multiplied as a matrix, those of few are looked up; a token of one set is never shared.
    many = seen >= max(2, count / 8)
    matrix = np.zeros((count, int(many.sum())), np.float32 if sizes.max() < 1 << 24 else np.float64)
    matrix[owners[many[ids]], (np.cumsum(many) - 1)[ids[many[ids]]]] = 1
    few = ~many[ids] & (seen[ids] > 1)
    ids, owners = ids[few], owners[few]
    rows = np.searchsorted(owners, np.arange(count + 1))
    holders = owners[np.argsort(ids, kind="stable")]
    lengths = np.bincount(ids, minlength=len(seen))
    starts = np.cumsum(lengths) - lengths
    end, step = split or count, max(1, STEP_OVERLAPS // count)
    for low in range(0, end, step):
        high, first = min(low + step, end), split or low
        block = matrix[low:high] @ matrix[first:].T
        for row in range(low, high):
            if len(own := ids[rows[row]:rows[row + 1]]):
                ends = np.cumsum(lengths[own])
                at = np.arange(ends[-1]) + np.repeat(starts[own] - ends + lengths[own], lengths[own])
                block[row - low] += np.bincount(holders[at], minlength=count)[first:]
        yield low, first, block.astype(np.int64)


def compare(sets: list[np.ndarray], copies: np.ndarray, split: int, num: int, den: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Compare every two sets, or with ``split`` each set before it with each later one.

    Returns for each set how many documents it is linked with, where ``copies`` says how
    many have each set, and a few of the links that connect the same sets as all do.
    """
    sizes, links = np.array([len(s) for s in sets]), np.zeros(len(sets), np.int64)
    part, edges = np.arange(len(sets)), []
    for low, first, shared in overlaps(sets, split):
        high = low + len(shared)
        hits = linked(sizes[first:], shared, sizes[low:high, None], num, den)
        if not split:
            hits = np.triu(hits, 1)
        links[low:high] += hits @ copies[first:]
        links[first:] += copies[low:high] @ hits
        for row in np.flatnonzero(hits.any(axis=1)):
            near = first + np.flatnonzero(hits[row])
            near = near[part[near] != part[low + row]]
            if len(near):
                parts, at = np.unique(part[near], return_index=True)
                edges += [(low + int(row), int(i)) for i in near[at]]
                part[np.isin(part, parts)] = part[low + row]
    return links, edges


def similar_documents(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """Group documents that links of similarity ``num / den`` or more connect.

    ``docs`` needs ``doc_id`` and ``text``.  A document's set holds its distinct
    runs of ``size`` words, with A-Z in lower case.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id``, the smallest doc_id that links
    reach, and ``n_links``, the number of other rows that it is linked with.  Null, empty and blank texts have an empty set and are linked with
    nothing.  Rows without a doc_id are left out.  Sets are compared
    by 64-bit hashes of their runs.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"doc_id": pa.int64(), "n": pa.int64(), "content": pa.int64(), "spread": pa.binary(),
                            "token": pa.int64(), "seen": pa.int64()})
        gathered, total, known = [], 0, set()

        def counted() -> pa.RecordBatch:
            # A token that only one document here has says nothing about its frequency.
            tokens, seen = np.unique(np.concatenate(gathered), return_counts=True)
            tokens, seen = tokens[seen > 1].view(np.int64), seen[seen > 1]
            none = pa.nulls(len(tokens), pa.int64())
            return pa.RecordBatch.from_arrays(
                [none, none, none, pa.nulls(len(tokens), pa.binary()), pa.array(tokens), pa.array(seen)], schema=schema)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = shingles(text.as_py(), size)
                key = content_key(tokens) if len(tokens) else None
                rows.append((doc_id, len(tokens), key, spread(tokens).tobytes() if len(tokens) else None, None, None))
                if key is not None and key not in known:
                    known.add(key)
                    gathered.append(tokens)
                    total += len(tokens)
                    if total > STEP_TOKENS:
                        yield counted()
                        gathered, total, known = [], 0, set()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        if gathered:
            yield counted()

    digests = written(docs.mapInArrow(
        digest, "doc_id long, n long, content long, spread binary, token long, seen long"), "ngram-digests")
    top = (digests.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen"))
           .where(F.col("seen") >= FREQUENT_FROM).orderBy(F.desc("seen"), "token").limit(FREQUENT_TOKENS).toArrow())
    tokens = top["token"].to_numpy().view(np.uint64)[::-1]
    by_token = np.argsort(tokens)
    frequent = spark.sparkContext.broadcast((tokens[by_token], by_token + 1))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known_tokens, known_ranks), done = frequent.value, set()
        for batch in batches:
            found, keys = [], []
            for text in batch.column(1):
                tokens = shingles(text.as_py(), size)
                # Above one half, a set of one token is similar to equal sets only.
                key = content_key(tokens) if len(tokens) > (2 * num > den) else None
                if key is None or key in done:
                    continue
                done.add(key)
                ranks = np.zeros(len(tokens), np.int64)
                if len(known_tokens):
                    at = np.minimum(np.searchsorted(known_tokens, tokens), len(known_tokens) - 1)
                    ranks = np.where(known_tokens[at] == tokens, known_ranks[at], 0)
                found.append(signatures(tokens, ranks, num, den))
                keys.append(key)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(keys, [len(f) for f in found]))],
                    ["signature", "content"])

    # One shuffle and one sort bring the texts that share a signature together, smallest content first.
    in_order = Window.partitionBy("signature").orderBy("content")
    postings = docs.mapInArrow(index, "signature long, content long").select(
        "signature", "content", F.min("content").over(in_order).alias("first"), F.dense_rank().over(in_order).alias("place"))
    lists = (postings.where("content <> first")
             .groupBy("signature", F.floor((F.col("place") - 2) / LIST_MEMBERS).alias("part"))
             .agg(F.min("first").alias("first"), F.sort_array(F.collect_set("content")).alias("others")))
    # A full part may go on in another one.
    part_of_long = (F.col("part") > 0) | (F.size("others") == LIST_MEMBERS)
    lists = written(lists.select(F.concat(F.array("first"), "others").alias("members"),
                                 F.when(part_of_long, F.col("signature")).alias("long")).distinct(), "ngram-lists")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between members of each list; for parts of a long list also a row for each group, to compare with other parts."""
        for batch in batches:
            found = []
            for signature, members in zip(*(c.to_pylist() for c in batch.columns)):
                counts = [unpacked(m["spread"]) if m["low"] is None else np.frombuffer(m["spread"], np.int32) for m in members]
                low, high = (np.array([int(c.sum()) if m[side] is None else m[side] for c, m in zip(counts, members)])
                             for side in ("low", "high"))
                links, group = early_links(counts, low, high, num, den)
                found += [(members[a]["content"], members[b]["content"], None, None, None, None) for a, b in links]
                if signature is None:
                    continue
                order = np.argsort(group, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                    bins = min(len(counts[i]) for i in rows)
                    highest = np.max([folded(counts[i], bins) for i in rows], axis=0)
                    found.append((members[rows[0]]["content"], None, signature, int(low[rows].min()), int(high[rows].max()),
                                  highest.tobytes()))
            types = [*[pa.int64()] * 5, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate(types)],
                                             ["a", "b", "long", "low", "high", "spread"])

    contents = digests.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("spread").alias("spread"),
        F.count(F.lit(1)).alias("copies"))
    compared = "a long, b long, long long, low long, high long, spread binary"
    whole = F.lit(None).cast("long")
    gathered = (lists.select("long", F.xxhash64("members").alias("list"), F.explode("members").alias("content"))
                .join(contents.select("content", "spread"), "content").groupBy("long", "list")
                .agg(F.collect_list(F.struct("content", "spread", whole.alias("low"), whole.alias("high"))).alias("members")))
    inside = written(gathered.select("long", "members").mapInArrow(possible, compared), "ngram-possible")
    # Groups from the parts of a long list meet those of about their size.  Sizes of similar sets are in the same band
    # or in neighbouring ones.  If a band has many groups, every two tiles of it meet.
    width = math.log(max(den / num, 1.01)) * (1 + 1e-9)
    bands = inside.where("long is not null").withColumn("band", F.explode(F.sequence(
        F.floor(F.log("low") / width), F.floor(F.log("high") / width) + 1)))
    counted = bands.groupBy("long", "band").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1")
    bands = bands.join(counted.select("long", "band", F.ceil(F.col("groups") / LIST_MEMBERS).alias("tiles")), ["long", "band"])
    bands = bands.withColumns({"tile": F.pmod(F.xxhash64("a"), "tiles"), "other": F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))})
    across = (bands.groupBy("long", "band", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"))
              .agg(F.collect_list(F.struct(F.col("a").alias("content"), "spread", "low", "high")).alias("members"))
              .select(whole.alias("long"), "members").mapInArrow(possible, compared))
    candidates = linked_groups(inside.where("b is not null").select("a", "b").unionByName(across.select("a", "b")), "ngram-candidates")

    # Groups too large for one task are cut into tiles, and every two tiles meet in a task.
    members = candidates.withColumnRenamed("node", "content").join(contents.drop("spread"), "content")
    totals = members.groupBy("group").agg(
        F.ceil(F.greatest(F.sum("n") / STEP_TOKENS, F.count(F.lit(1)) / STEP_TEXTS)).alias("tiles"))
    members = written(members.join(totals, "group"), "ngram-members")
    tasks = max(1, (members.agg(F.sum("n")).first()[0] or 0) * 2 // STEP_TOKENS)
    tile = F.pmod(F.xxhash64("content"), "tiles")

    def verify(table: pa.Table) -> pa.Table:
        table, found = table.sort_by([(c, "ascending") for c in ("group", "low", "high", "tile", "content")]), []
        groups, lows, highs, tiles, keys, copies = (
            table[c].to_numpy() for c in ("group", "low", "high", "tile", "content", "copies"))
        texts = table["text"]
        changes = (np.diff(groups) != 0) | (np.diff(lows) != 0) | (np.diff(highs) != 0)
        for start, end in zip(cuts := [0, *(np.flatnonzero(changes) + 1), len(groups)], cuts[1:]):
            # Rows may share a doc_id: of those, one with the text that is meant counts.
            sets, known = {}, set()
            for i in range(start, end):
                if keys[i] not in known and content_key(tokens := shingles(texts[i].as_py(), size)) == keys[i]:
                    known.add(keys[i])
                    sets[i] = tokens
            at = np.array(list(sets), np.int64)
            split = 0 if lows[start] == highs[start] else int((tiles[at] == lows[start]).sum())
            if len(at) < 2 or lows[start] != highs[start] and split in (0, len(at)):
                continue
            links, edges = compare(list(sets.values()), copies[at], split, num, den)
            found += [(keys[i], None, n) for i, n in zip(at, links) if n]
            found += [(keys[at[a]], keys[at[b]], None) for a, b in edges]
        return pa.table({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate(("a", "b", "links"))})

    # Most documents have no candidates.  Hashing doc_ids to MEMBER_SLOTS values gives a list of
    # bounded size that keeps nearly all other texts out of the shuffle; the join then is exact.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(MEMBER_SLOTS))
    slots = members.select(slot.alias("slot")).distinct()
    near = docs.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi")
    # Texts travel, not their tokens, which take more room.
    sets = near.join(members, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    sets = sets.withColumns({"tile": tile, "low": F.least(tile, "other"), "high": F.greatest(tile, "other")})
    task = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.xxhash64("group", "low", "high"))
    links = written(sets.select(task.alias("task"), "group", "low", "high", "tile", "content", "copies", "text")
                    .groupBy("task").applyInArrow(verify, "a long, b long, links long"), "ngram-links")
    groups = linked_groups(links.where("b is not null").select("a", "b"), "ngram-groups")
    linked_with = links.where("b is null").groupBy(F.col("a").alias("content")).agg(F.sum("links").alias("links"))

    found = contents.select("content", "doc_id", "copies").join(groups.withColumnRenamed("node", "content"), "content", "left")
    found = found.withColumn("group", F.coalesce("group", "content"))
    least = found.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = found.join(least, "group").join(linked_with, "content", "left").select(
        "content", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    rows = digests.where("doc_id is not null").select("doc_id", F.col("n").alias("n_shingles"), "content")
    return rows.join(found, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
