"""Near-duplicate detection by SuperMinHash signatures, banding and exact verification.

Every run of words ranks the places of a signature in an order of its own, and a
place keeps the smallest rank with a random fraction.  As ranks of a run never
repeat, a signature varies less than with independent hashes.  Ranks are handed out
one at a time for all runs, and a text is done as soon as each of its places has a value,
since later ranks are larger: long texts need one or two.

Texts that agree in a band are candidates.  Estimates from the signatures keep them in small
groups, and whole sets are compared before anything is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwave.llm.ngram_join import content_key, mixed, shingles
from heatwave.llm.work import linked_groups, written

# Bands and places in a band.  Two texts of similarity 0.85 agree in no band once in 100 million
# times (0.80: once in 200,000).
BANDS, BAND_PLACES = 40, 6
PLACES = BANDS * BAND_PLACES
# Pairs whose estimate is lower by so much than the similarity asked for are no candidates: over six standard deviations.
SLACK = 0.16
# Runs that are ranked at a time; runs that one verification task compares; most texts of a band that are compared at once.
STEP_RUNS, STEP_TOKENS, LIST_TEXTS = 50_000, 2_000_000, 512
# Most rows in the list that keeps texts without candidates out of the last shuffle.
SLOTS = 1 << 19
FRACTION = np.uint64(48)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signatures (rank and fraction in one number) of sets of 64-bit hashes, none of them empty."""
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    signature = np.full((len(sets), PLACES), ~np.uint64(0))
    order = None
    for rank in range(PLACES):
        drawn = mixed(tokens + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = rank + ((drawn >> np.uint64(32)) % np.uint64(PLACES - rank)).astype(np.int64)
        if order is not None:
            # The next step of shuffling the places: swap this one with a later one.
            rows = np.arange(len(tokens))
            picked = order[rows, place]
            order[rows, place] = order[:, rank]
            order[:, rank] = picked
        else:
            picked = place
        value = (np.uint64(rank) << FRACTION) | (mixed(drawn) >> np.uint64(16))
        np.minimum.at(signature.reshape(-1), owners * PLACES + picked, value)
        going = (signature == ~np.uint64(0)).any(axis=1)[owners]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(PLACES, dtype=np.uint8), (int(going.sum()), 1))
            rows, first = np.arange(len(order)), place[going]
            order[:, 0], order[rows, first] = first, 0
        else:
            order = order[going]
        tokens, owners = tokens[going], owners[going]
    return signature


def bands(signature: np.ndarray) -> np.ndarray:
    """One number for each band of each signature; bands never share one but by chance."""
    parts = signature.reshape(len(signature), BANDS, BAND_PLACES)
    found = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_PLACES):
        found = mixed(found * np.uint64(0xC2B2AE3D27D4EB4F) + parts[:, :, i])
    return found.view(np.int64)


def joined(count: int, near) -> list[tuple[int, int]]:
    """Pairs that connect items ``0 .. count - 1`` as all links do; ``near(i, others)`` says which are linked with i."""
    left, reached, pairs = np.arange(count), [], []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
            continue
        at = reached.pop()
        hit = near(at, left)
        pairs += [(at, int(i)) for i in left[hit]]
        reached += left[hit].tolist()
        left = left[~hit]
    return pairs


def links(sets: list[np.ndarray], num: int, den: int) -> list[tuple[int, int]]:
    """Links of similarity ``num / den`` or more that connect ``sets`` as all such links do."""
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts, held = np.append(0, np.cumsum(sizes)), np.zeros(int(ids.max()) + 1, bool)

    def near(at: int, others: np.ndarray) -> np.ndarray:
        # The smaller set bounds what is shared.
        hit = den * np.minimum(sizes[others], sizes[at]) >= num * np.maximum(sizes[others], sizes[at])
        if hit.any():
            own, some = ids[starts[at] : starts[at + 1]], others[hit]
            held[own] = True
            begins = np.cumsum(sizes[some]) - sizes[some]
            places = np.arange(sizes[some].sum()) + np.repeat(starts[some] - begins, sizes[some])
            shared = np.add.reduceat(held[ids[places]], begins, dtype=np.int64)
            held[own] = False
            hit[hit] = den * shared >= num * (sizes[some] + sizes[at] - shared)
        return hit

    return joined(len(sets), near)


def distinct_documents(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """Group documents that links of similarity ``num / den`` or more connect, and keep one of each group.

    ``docs`` needs ``doc_id`` and ``text``.  A document's set holds its distinct runs of
    ``size`` words, with A-Z in lower case; fewer words are one run.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id``, the smallest doc_id that links reach,
    and ``kept``, whether that is its own.  Null, empty and blank texts have an empty set and are
    linked with nothing.  Rows without a doc_id are left out.  Similarities below 0.8 need more bands.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set = set()
        for batch in batches:
            ids, low = batch.column(0), 0
            sets, keys, runs = [], [], 0
            for high, text in enumerate(batch.column(1), 1):
                sets.append(tokens := shingles(text.as_py(), size))
                keys.append(content_key(tokens) if len(tokens) else None)
                runs += len(tokens)
                if runs < STEP_RUNS and high < batch.num_rows:
                    continue
                # Equal sets in one task are signed once.
                new = {k: i for i, k in reversed(list(enumerate(keys))) if k is not None and k not in known}
                known.update(new)
                signed = dict(zip(new, signatures([sets[i] for i in new.values()]))) if new else {}
                found = dict(zip(signed, bands(np.array(list(signed.values()))))) if new else {}
                first = [new.get(k) == i if k in new else False for i, k in enumerate(keys)]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(low, high - low), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                    pa.array([found[k] if f else None for k, f in zip(keys, first)], pa.list_(pa.int64())),
                    pa.array([signed[k].astype(np.uint8).tobytes() if f else None for k, f in zip(keys, first)], pa.binary()),
                ], ["doc_id", "n", "content", "bands", "sketch"])
                low, sets, keys, runs = high, [], [], 0

    digests = written(docs.mapInArrow(digest, "doc_id long, n long, content long, bands array<long>, sketch binary"),
                      "minhash-digests")
    contents = digests.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    signed = digests.where("bands is not null")

    # A band's texts are counted before any are gathered, so a band of many is dealt over several lists.
    postings = signed.select("content", F.explode("bands").alias("band")).distinct()
    shared = postings.groupBy("band").agg(F.min("content").alias("first"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    part = F.pmod(F.xxhash64("content"), F.ceil(F.col("texts") / LIST_TEXTS))
    lists = postings.join(shared, "band").groupBy("band", part.alias("part"), "first", (F.col("texts") > LIST_TEXTS).alias("long")).agg(
        F.sort_array(F.collect_set("content")).alias("members"))
    lists = written(lists.select("members", "long", F.when(F.col("long"), F.col("first")).alias("first")).distinct(), "minhash-lists")

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = round((num / den - SLACK) * PLACES)
        for batch in batches:
            edges = []
            for members in batch.column(0).to_pylist():
                sketches = np.frombuffer(b"".join(m["sketch"] for m in members), np.uint8).reshape(len(members), PLACES)
                alike = lambda at, others: (sketches[others] == sketches[at]).sum(axis=1) >= least
                edges += [(members[a]["content"], members[b]["content"]) for a, b in joined(len(members), alike)]
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    sketches = signed.groupBy("content").agg(F.first("sketch").alias("sketch"))
    gathered = (lists.where("not long").select(F.xxhash64("members").alias("list"), F.explode("members").alias("content"))
                .join(sketches, "content").groupBy("list").agg(F.collect_list(F.struct("content", "sketch")).alias("members")))
    # Lists of one band can't be compared with each other here: their texts stay candidates of one of them.
    across = lists.where("long").select(F.explode("members").alias("a"), F.col("first").alias("b")).where("a <> b")
    candidates = linked_groups(gathered.select("members").mapInArrow(estimate, "a long, b long").unionByName(across),
                               "minhash-candidates")

    # Groups too large for one task are cut into tiles, and every two tiles meet in a task.
    members = candidates.withColumnRenamed("node", "content").join(contents, "content")
    totals = members.groupBy("group").agg(F.ceil(F.sum("n") * 2 / STEP_TOKENS).alias("tiles"))
    members = written(members.join(totals, "group"), "minhash-members")
    tasks = max(1, (members.agg(F.sum("n")).first()[0] or 0) * 2 // STEP_TOKENS)

    def verify(table: pa.Table) -> pa.Table:
        table, found = table.sort_by([(c, "ascending") for c in ("group", "low", "high", "content")]), []
        cuts = np.stack([table[c].to_numpy() for c in ("group", "low", "high")])
        keys, texts = table["content"].to_pylist(), table["text"]
        changes = np.flatnonzero((np.diff(cuts) != 0).any(axis=0)) + 1
        for start, end in zip([0, *changes], [*changes, len(keys)]):
            # Rows may share a doc_id: the text that is meant counts.
            sets = {keys[i]: s for i in range(start, end) if content_key(s := shingles(texts[i].as_py(), size)) == keys[i]}
            names = list(sets)
            if len(names) > 1:
                found += [(names[a], names[b]) for a, b in links(list(sets.values()), num, den)]
        return pa.table({c: pa.array([f[i] for f in found], pa.int64()) for i, c in enumerate("ab")})

    # Hashing doc_ids to SLOTS values gives a list of bounded size that keeps nearly
    # all texts without candidates out of the shuffle; the join then is exact.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    near = docs.withColumn("slot", slot).join(F.broadcast(members.select(slot.alias("slot")).distinct()), "slot", "left_semi")
    tile = F.pmod(F.xxhash64("content"), "tiles")
    sets = near.join(members, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    # With several tiles, a task that two of them meet in also compares each with itself.
    sets = sets.withColumns({"low": F.least(tile, "other"), "high": F.greatest(tile, "other")}).where("tiles = 1 or low < high")
    task = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.xxhash64("group", "low", "high"))
    found = sets.select(task.alias("task"), "group", "low", "high", "content", "text").groupBy("task").applyInArrow(verify, "a long, b long")
    groups = linked_groups(found, "minhash-groups").withColumnRenamed("node", "content").join(contents.select("content", "doc_id"), "content")
    least = groups.groupBy("group").agg(F.min("doc_id").alias("least"))
    groups = groups.join(least, "group").select("content", "least")
    least = contents.join(groups, "content", "left").select("content", F.coalesce("least", "doc_id").alias("component_id"))
    return digests.select("doc_id", F.col("n").alias("n_shingles"), "content").join(least, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
