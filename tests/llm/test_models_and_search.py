"""Quality rules by held-out accuracy, search by brute force, revisits by example."""

import datetime as dt
import random

import numpy as np

from heatwave.llm import cover_tree, quality_rules
from heatwave.llm.revisits import canonical_url, resolve_revisits
from heatwave.sources.tables import read_table


def test_rules_hold_on_documents_kept_from_them(spark, data_dir, docs):
    root = f"{data_dir}/sf0.01"
    labels, texts = read_table(spark, root, "labels"), read_table(spark, root, "documents")
    rules = quality_rules.learn_quality(texts, labels.where("doc_id % 3 > 0"))
    scored = quality_rules.score_quality(texts, rules).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.93
    odd = quality_rules.score_quality(docs, rules).collect()
    assert all(0 <= r.score <= 1 for r in odd) and len({r.score for r in odd if not r.text}) == 1
    assert quality_rules.learn_quality(texts, labels.limit(0)).rules == ()


def test_search_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.25, 1.0]) for _ in range(4)]) for i in range(400)]
    odd = [(500, None), (600, [1.0, None, 0.0, 0.0]), (700, [float("nan")] * 4), (800, [float("inf")] * 4), (900, []), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>")
    found = sorted(tuple(r) for r in cover_tree.nearest_rows(table, "vec_id % 100 = 0", block_rows=60).collect())
    whole, want = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}, []
    for q in range(0, 400, 100):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert found == want
    assert cover_tree.nearest_rows(table.limit(0), "vec_id % 100 = 0").count() == 0


def test_pruned_search_is_exact():
    rng = np.random.default_rng(8)
    data = np.floor(rng.normal(size=(40, 1, 3)) * 4000 + rng.normal(size=(40, 50, 3)) * 60).reshape(-1, 3)
    scores, ids = cover_tree.search(data[::40], np.arange(0, 2000, 40), data, np.arange(2000), 5, leaf_rows=8)
    for row, q in enumerate(range(0, 2000, 40)):
        all_scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(2000), -all_scores)) if i != q][:5]
        assert ids[row].tolist() == best and scores[row].tolist() == all_scores[best].tolist()


def test_levels_of_a_cover_tree():
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(9, 1, 2)) * 5000 + rng.normal(size=(9, 40, 2)) * 50]).reshape(-1, 2).round()
    points = np.vstack([points, points[:30]])
    tree = cover_tree.cover_tree(points, leaf_rows=4)

    def check(node):
        away = np.linalg.norm(points[node.rows] - points[node.row], axis=1)
        assert away.max() <= node.radius and node.row in node.rows
        if node.children:
            assert node.row in [c.row for c in node.children]
            assert sorted(r for c in node.children for r in c.rows) == node.rows.tolist()
        return 1 + sum(map(check, node.children))

    assert tree.rows.tolist() == list(range(len(points))) and check(tree) > 20
    centres = np.array([points[c.row] for c in tree.children])
    apart = np.linalg.norm(centres[:, None] - centres, axis=2)[np.triu_indices(len(centres), 1)]
    assert apart.min() > max(np.linalg.norm(points[g.row] - points[c.row]) for c in tree.children for g in c.children or [c])
    assert not cover_tree.cover_tree(np.ones((50, 3)), leaf_rows=1).children


def test_most_cells_of_clustered_vectors_are_out_of_reach():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(64, 16)) * 1000
    data = centres[:, None] + rng.normal(size=(64, 30, 16)) * 20
    radii = np.linalg.norm(data - centres[:, None], axis=2).max(axis=1)
    queries = data[:, 0]
    products = queries @ data.reshape(-1, 16).T
    least = np.sort(products, axis=1)[:, -10]
    near = cover_tree.within_reach(queries, least, centres, radii)
    assert near.mean() < 0.1
    assert near[(products >= least[:, None]).reshape(64, 64, 30).any(axis=2)].all()


def test_revisits(spark):
    # Captures made up for the test.
    at = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
    rows = [
        (1, "http://www.Site.org:80/a/?utm_source=x", at[0], False, {"ETag": '"1"', "Content-Length": "9", "Date": "1"}),
        (2, "https://site.org/a#top", at[1], True, {"etag": 'W/"1"', "content-length": "0", "date": "2"}),
        (3, "http://site.org/a", at[2], False, {"ETag": '"2"'}),
        (4, "http://site.org/a", at[3], True, {"ETag": '"1"'}),
        (5, "http://site.org/a", at[3], True, None),
        (6, "http://site.org/b", at[4], True, {}),
        (7, None, at[4], True, {}),
        (8, "http://site.org/a", None, True, {}),
    ]
    table = spark.createDataFrame(rows, "capture_id long, url string, captured_at timestamp, is_revisit boolean, headers map<string,string>")
    found = {r.capture_id: (r.response_id, r.outcome, r.headers) for r in resolve_revisits(table).collect()}
    assert found == {
        2: (1, "resolved", {"etag": 'W/"1"', "content-length": "9", "date": "2"}), 4: (3, "changed", None),
        5: (3, "resolved", {"etag": '"2"'}), 6: (None, "no response", None), 7: (None, "no response", None),
        8: (None, "no response", None)}
    urls = spark.createDataFrame([("HTTPS://u@www.A.com:443/x/?b=2&a=1&utm_id=3#f",), ("a.com/x?a=1&b=2",)], "u string")
    assert [r[0] for r in urls.select(canonical_url(urls.u)).collect()] == ["a.com/x?a=1&b=2"] * 2
    assert resolve_revisits(table.limit(0)).count() == 0
