"""Each operator against a direct computation over small, odd documents."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatwave.llm import encoders, merkle, mixing, ngram_join, packing, token_counts, token_files
from heatwave.llm.hilbert import curve_index, hilbert_shards
from heatwave.llm.work import linked_groups


@pytest.mark.parametrize("list_members", [ngram_join.LIST_MEMBERS, 4])
def test_groups_equal_those_of_all_pairs(spark, docs, monkeypatch, list_members):
    monkeypatch.setattr(ngram_join, "LIST_MEMBERS", list_members)
    rng = random.Random(5)
    made_up = [" ".join(rng.choice("abcdefgh") * 2 for _ in range(rng.randint(1, 9))) for _ in range(150)]
    made_up += [" ".join(f"t{j if rng.random() > 0.03 else rng.randint(50, 99)}" for j in range(40)) for _ in range(60)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(made_up)], "doc_id long, text string").unionByName(
        docs.select((F.col("doc_id") + 1000).alias("doc_id"), "text"))
    for size, num in ((2, 60), (4, 85), (1, 50), (2, 30)):
        texts = {r.doc_id: (r.text or "").lower().split() for r in rows.collect()}
        sets = {k: {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for k, w in texts.items()}
        group = {k: k for k in sets}
        for a in sorted(sets):
            for b in sorted(sets):
                both = len(sets[a] & sets[b])
                if a < b and both and 100 * both >= num * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if g == high else g for k, g in group.items()}
        found = ngram_join.similar_documents(rows, size, num, 100).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(k, len(s), group[k]) for k, s in sets.items()}


@pytest.mark.parametrize("tile_texts", [ngram_join.STEP_TEXTS, 7])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, tile_texts):
    monkeypatch.setattr(ngram_join, "STEP_TEXTS", tile_texts)
    monkeypatch.setattr(ngram_join, "STEP_OVERLAPS", 100)
    rng = random.Random(6)
    # Made-up near copies, some of them exact copies of each other, and a text of its own.
    texts = [" ".join(f"t{j}" if rng.random() > 0.03 else rng.choice("xyz") for j in range(40)) for _ in range(50)]
    texts += texts[:5] + texts[:2] + ["", None, "alone here"]
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := (t or "").split()) else set() for t in texts]
    want = {i: sum(i != j and len(a & b) > 0 and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(sets))
            for i, a in enumerate(sets)}
    assert len({*want.values()}) > 5
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in ngram_join.similar_documents(rows, 2, 80, 100).collect()} == want


def test_unrelated_texts_with_frequent_runs_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT_TOKENS", 30)
    monkeypatch.setattr(ngram_join, "LIST_MEMBERS", 16)
    candidates = []

    def recorded(edges, purpose):
        groups = linked_groups(edges, purpose)
        if purpose == "ngram-candidates":
            candidates.extend(r["count"] for r in groups.groupBy("group").count().collect())
        return groups

    monkeypatch.setattr(ngram_join, "linked_groups", recorded)
    rng = random.Random(4)
    # Made-up texts that share many frequent words but few of their words, and one group of near copies.
    texts = [" ".join([f"common{rng.randint(0, 99)}" for _ in range(40)] + [f"own{i}-{j}" for j in range(80)]) for i in range(900)]
    texts += [" ".join(f"t{j}" if rng.random() > 0.01 else "x" for j in range(90)) for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(rows, 1, 80, 100).collect()}
    assert all(found[i] == (i if i < 900 else 900) for i in range(1000))
    assert sorted(candidates)[-1] <= 100 and sum(candidates) < 150


def test_bins_hold_every_token():
    rng = np.random.default_rng(9)
    for n in (1, 40, 3000):
        tokens = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        counts = ngram_join.unpacked(ngram_join.spread(tokens).tobytes())
        assert counts.tolist() == np.bincount((tokens % np.uint64(len(counts))).astype(int), minlength=len(counts)).tolist()


def test_frequent_tokens_share_a_signature():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(2, 400))
        pool = np.unique(rng.integers(0, 2**63, n + 60).astype(np.uint64))
        ranks = {int(t): (i + 1 if rng.random() < 0.9 else 0) for i, t in enumerate(rng.permutation(pool))}
        a = pool[:n]
        b = np.unique(np.concatenate([a[int(n * 0.08):], pool[n:n + int(n * 0.05)]]))
        both = np.intersect1d(a, b).size
        if 100 * both >= 85 * (len(a) + len(b) - both):
            found = [set(ngram_join.signatures(s, np.array([ranks[int(t)] for t in s]), 85, 100).tolist()) for s in (a, b)]
            assert found[0] & found[1]


def test_linked_groups_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert linked_groups(chain).select("group").distinct().collect()[0].group == 0
    assert linked_groups(chain.limit(0)).count() == 0


def test_fingerprints(docs, texts):
    ids = sorted(texts)
    rows = {r.doc_id: r for r in merkle.edited_fingerprints(docs.unionByName(docs.where("doc_id = 9"))).collect()}
    assert sorted(rows) == ids
    for i, doc_id in enumerate(ids):
        text, following, half = texts[doc_id], texts[ids[i - 1]], len(texts[doc_id]) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[doc_id].fingerprint == rows[doc_id].edited_fingerprint) == (text == edited)
        assert 0 <= rows[doc_id].near_next <= 1 and 0 <= rows[doc_id].near_edited <= 1
    assert len({r.fingerprint for r in rows.values()}) == len(set(texts.values()))
    assert merkle.edited_fingerprints(docs.limit(0)).count() == 0


def test_one_inserted_character_changes_few_passages(spark):
    rng = random.Random(8)
    # Made-up lines without sentence marks: Chinese characters, few different characters, code, numbers.
    lines = ["".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(4000)), "".join(rng.choices("日本語のテキスト", k=4000)),
             ";".join(f"{rng.choice('abcdxyz')}={rng.randint(0, 999)}" for _ in range(1500)),
             " ".join(str(rng.randint(0, 9999)) for _ in range(1500))]
    rows = [(2 * i + j, "+" * j + line) for i, line in enumerate(lines) for j in (0, 1)]
    found = merkle.edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert min(r.near_next for r in found if r.doc_id % 2) > 0.9
    # The passages are small enough to tell texts apart.
    leaves = spark.createDataFrame(rows, "doc_id long, text string").select(F.size(F.flatten(merkle.passages(F.col("text")))))
    assert min(r[0] for r in leaves.collect()) > 80


def test_edits_are_located(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices(["sün", "rain", "wind,", "snow.", "日本語", "fog"], k=60)) for _ in range(200)]
    edited = [*lines[:50], lines[50][:100] + "HERE" + lines[50][100:], *lines[51:120], *lines[121:], "at the end"]
    rows = [(1, "\n".join(lines), "\n".join(edited)), (2, "same", "same"), (3, None, ""), (4, "", "all new"), (5, "x\ny", "y\nx")]
    table = spark.createDataFrame(rows, "added int, a string, b string")
    found = {r.a: r for r in merkle.located_edits(table, "a", "b").collect()}
    r = found[rows[0][1]]
    for spans, texts in ((r.removed, lines), (r.added, edited)):
        assert all(texts[s.line][s.start : s.end] == s.text for s in spans)
    assert {s.line for s in r.removed} == {50, 120} and {s.line for s in r.added} == {50, 199}
    here = [s for s in r.added if s.line == 50]
    assert "HERE" in "".join(s.text for s in here) and len(here) <= 3 and here[0].start <= 100 <= here[-1].end
    assert [tuple(s) for s in found[""].added] == [(0, 0, 7, "all new")]
    assert all(not found[a].removed and not found[a].added for a in ("same", None, "x\ny"))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_as_whole_texts(tokenizers_dir, name, texts):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    parts = [*"aB é\n\t!3", "  ", "'s", "\x1c", "\x85", "　", "́", "İ", "Σ", "<|endoftext|>", " the"]
    made_up = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)] + list(texts.values())
    whole = Tokenizer.from_file(f"{tokenizers_dir}/{name}").encode_batch(made_up, add_special_tokens=False)
    found = encoders.IdEncoder(f"{tokenizers_dir}/{name}", 4).encode(made_up)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [x.ids for x in whole]


def test_a_step_holds_little_more_than_one_long_text():
    taken = list(encoders.steps(["a" * 1_000_000, None, "b" * 1_000_000, "c" * 1_000_000, "d"]))
    assert [[len(t) for t in part] for part in taken] == [[1_000_000, 0, 1_000_000], [1_000_000, 1]]


def test_words_of_many_texts_are_looked_up_once(tokenizers_dir, monkeypatch):
    encoder, looked_up = encoders.IdEncoder(f"{tokenizers_dir}/byte_bpe_50k.json", 2), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: (looked_up.extend(pieces), learn(pieces)))
    found = encoder.encode(["one two, one  two\nthree"] * 500 + ["<|endoftext|>"])
    assert sorted(looked_up) == ["\nthree", "  two", " one", " two", ",", "one"]
    assert len(set(found[:500])) == 1 and len(found) == 501
    assert encoder.encode([]) == [] and len(encoder.encode(["<|endoftext|>"])[0]) == 2 and encoder.encode(["", ""]) == [b"", b""]


def test_token_counts(tokenizers_dir, docs, texts):
    import sentencepiece

    model = f"{tokenizers_dir}/piece_bpe_32k.model"
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, model).collect()}
    assert found == {k: (len(t.encode()), n := len(whole.encode(t)), n > 4096) for k, t in texts.items()}


def test_token_files_round_trip(spark, tokenizers_dir, docs, texts, work_dir):
    from tokenizers import Tokenizer

    name = f"{tokenizers_dir}/byte_bpe_50k.json"
    parts = token_files.write_token_files(docs, work_dir, name, 2)
    rows = sorted(token_files.read_token_files(parts, work_dir).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    start, whole = 0, Tokenizer.from_file(name)
    for r in rows:
        ids = whole.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    # Many files are read by many tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parts = token_files.write_token_files(docs, work_dir, name, 2)
    assert parts.count() > 2
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert token_files.read_token_files(parts, work_dir).select(F.spark_partition_id()).distinct().count() > 1
    assert token_files.write_token_files(docs.limit(0), work_dir, name, 2).count() == 0


def test_packing_places_every_token_once(tokenizers_dir, docs):
    pieces = packing.packed_pieces(docs.unionByName(docs.where("doc_id = 18")), f"{tokenizers_dir}/word_bpe_49k.json", length=256)
    placed = packing.pack(pieces.drop("ids"), 256).collect()
    assert len(placed) == pieces.count()
    ends = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) * 256 < 1.1 * sum(ends.values())
    assert packing.pack(pieces.drop("ids").limit(0), 256).count() == 0


@pytest.mark.parametrize("lengths", [[9], [17], [33], [65], range(2, 40), [100, 7, 600, 130], [2048, 1]])
def test_packing_wastes_little_on_short_pieces(spark, lengths):
    rows = spark.range(40_000).selectExpr("id as doc_id", "0 as start", f"array({','.join(map(str, lengths))})[id % {len(lengths)}] as length",
                                          "-id as position")
    placed = packing.pack(rows, 2048).selectExpr("sequence_id", "length", "offset", "doc_id + position as zero").toPandas()
    placed = placed.sort_values(["sequence_id", "offset"])
    sums = placed.groupby("sequence_id")["length"]
    assert len(placed) == 40_000 and not placed["zero"].any() and (placed["offset"] == sums.cumsum() - placed["length"]).all()
    assert sums.sum().max() <= 2048 and placed["length"].sum() > 0.98 * 2048 * sums.ngroups


def test_packed_ids_are_those_of_whole_texts(tokenizers_dir, docs, texts):
    from tokenizers import Tokenizer

    pieces = packing.packed_pieces(docs, f"{tokenizers_dir}/word_bpe_49k.json", length=100)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.packed_sequences(pieces, packing.pack(pieces.drop("ids"), 100)).collect()}
    whole, found = Tokenizer.from_file(f"{tokenizers_dir}/word_bpe_49k.json"), {}
    for r in packing.pack(pieces.drop("ids"), 100).orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).extend(sequences[r.sequence_id][r.offset : r.offset + r.length].tolist())
    assert found == {i: whole.encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}


def test_cutting_patterns_are_near_the_least():
    # Bins cut at random can be put together again without waste, so their number is the least possible.
    rng, bins = np.random.default_rng(2), 20_000
    cuts = [np.diff([0, *sorted(rng.choice(np.arange(1, 64), rng.integers(1, 5), replace=False)), 64]) for _ in range(bins)]
    demand = np.bincount(np.concatenate(cuts), minlength=65)
    sizes = np.flatnonzero(demand)
    plan = packing.cutting_patterns(sizes, demand[sizes], 64)
    assert (sum(p * n for p, n in plan) == demand[sizes]).all() and all(p @ sizes <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.003 * bins + 64


def test_mix_reaches_its_targets(spark, docs, texts):
    rng = random.Random(3)
    made_up = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.randint(0, 200))), rng.choice([None, "a", "a", "a", "é", "z"]))
               for i in range(600)]
    rows = spark.createDataFrame(made_up, "doc_id long, text string, source string")
    first, again = (sorted(mixing.mix_sources(r, shard_rows=50).drop("source").collect()) for r in (rows, rows.repartition(7)))
    assert first == again and len(first) == 600
    taken, target = {}, {}
    for r in first:
        source = made_up[r.doc_id][2]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", made_up[r.doc_id][1])) and 0 <= r.taken <= 2 * r.size
        taken[source], target[source] = taken.get(source, 0) + r.taken, r.target
    assert all(abs(taken[s] - target[s]) <= 200 for s in taken)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in first)) < 1e-6
    assert mixing.mix_sources(docs).count() == len(texts) and mixing.mix_sources(docs.limit(0)).count() == 0


def test_highest_quotients_get_the_seats(spark):
    rng = random.Random(4)
    for seats in (1, 7, 100):
        weights = [rng.choice([0, 1, 5, 40, 1000]) + rng.random() for _ in range(9)]
        rows = spark.createDataFrame([(0, i, w, seats) for i, w in enumerate(weights)], "g int, k int, w double, seats long")
        quotients = sorted(((w / (n + 0.5), i) for i, w in enumerate(weights) for n in range(seats)), reverse=True)[:seats]
        found = {r.k: r.quota for r in mixing.apportion(rows, "g", "k", "w", "seats").collect()}
        assert found == {i: sum(j == i for _, j in quotients) for i in range(9)}


def test_hilbert_shards(docs, texts):
    cells = sorted(((x, y, z) for x in range(8) for y in range(8) for z in range(8)), key=lambda c: curve_index(c, 3))
    assert sorted(curve_index(c, 3) for c in cells) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(*pair)) == 1 for pair in zip(cells, cells[1:]))
    clashing = docs.withColumns({"total_rows": F.lit(1), "before": F.lit(2)})
    rows = hilbert_shards(clashing, ["lang", "source"], ["doc_id"], 4).collect()
    assert {(r.position, r.total_rows, r.before) for r in rows} == {(i, 1, 2) for i in range(len(texts))}
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [3, 4, 4, 4] and all(v == list(range(len(v))) for v in slots.values())
    assert hilbert_shards(docs.limit(0), ["source"], ["doc_id"], 4).count() == 0


def test_hilbert_levels_tell_long_strings_apart(spark):
    rows = spark.range(64).selectExpr("id", "concat('https://host-', id % 4) as source")
    found = hilbert_shards(rows, ["source"], ["id"], 4).collect()
    assert {(r.source, r.shard) for r in found} == {(f"https://host-{i}", i) for i in range(4)}
