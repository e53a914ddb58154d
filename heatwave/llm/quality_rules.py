"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees grown on labelled documents give conjunctive rules (one for each
path), a lasso logistic regression weighs them and drops most, and what is
left is compiled into one Spark column expression that scores any text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text (null: empty).  All are finite for every text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")

    def count(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    return {"chars": F.length(text), "words": F.size(words), "distinct_words": F.size(F.array_distinct(words)),
            "lines": F.size(F.split(text, "\n")), "letters": count(r"\p{L}+"), "capitals": count(r"\p{Lu}+"),
            "digits": count(r"\p{N}+"), "stops": count(r"[.,;:]+"), "marks": count(r"[^\p{L}\p{N}\s.,;:]+")}


def features(stats: str) -> dict[str, Column]:
    """Features from a column that holds ``statistics`` as a struct."""
    s = {k: F.col(f"{stats}.{k}").cast("double") for k in
         ("chars", "words", "distinct_words", "lines", "letters", "capitals", "digits", "stops", "marks")}
    words, chars = F.greatest(s["words"], F.lit(1.0)), F.greatest(s["chars"], F.lit(1.0))
    return {"words": s["words"], "distinct_share": s["distinct_words"] / words, "word_length": s["chars"] / words,
            "distinct_root": s["distinct_words"] / F.sqrt(words), "letter_share": s["letters"] / chars,
            "capital_share": s["capitals"] / F.greatest(s["letters"], F.lit(1.0)), "digit_share": s["digits"] / chars,
            "stops_per_word": s["stops"] / words, "marks_per_word": s["marks"] / words,
            "words_per_line": s["words"] / s["lines"]}


Rule = tuple[tuple[str, bool, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a rule is a conjunction of (feature, above, threshold)."""

    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, values: dict[str, Column]) -> Column:
        """Probability of label 1 as a column expression over feature columns."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, above, threshold in rule:
                holds = holds & ((values[name] > threshold) if above else (values[name] <= threshold))
            total = total + F.when(holds, F.lit(weight)).otherwise(0.0)
        return 1.0 / (1.0 + F.exp(-total))


def tree_paths(x: np.ndarray, target: np.ndarray, weight: np.ndarray, names: list[str], depth: int,
               least: float = 10.0) -> tuple[list[Rule], np.ndarray]:
    """Grow one regression tree; every node below the root is a rule.  Also returns the tree's fit."""
    rules, fit = [], np.zeros(len(x))

    def grow(rows: np.ndarray, path: Rule) -> None:
        w, t = weight[rows], target[rows]
        fit[rows] = (w @ t) / max(w.sum(), 1e-9)
        if path:
            rules.append(path)
        if len(path) == depth:
            return
        best = (1e-9, None, None)
        for j in range(x.shape[1]):
            order = np.argsort(x[rows, j], kind="stable")
            v, sw, st = x[rows, j][order], np.cumsum(w[order]), np.cumsum((w * t)[order])
            cut = np.flatnonzero((v[1:] > v[:-1]) & (np.arange(1, len(v)) >= least) & (np.arange(len(v) - 1, 0, -1) >= least))
            if len(cut):
                gain = st[cut] ** 2 / (sw[cut] + 1e-9) + (st[-1] - st[cut]) ** 2 / (sw[-1] - sw[cut] + 1e-9) - st[-1] ** 2 / sw[-1]
                i = int(gain.argmax())
                if gain[i] > best[0]:
                    best = (gain[i], j, float((v[cut[i]] + v[cut[i] + 1]) / 2))
        if best[1] is not None:
            above = x[rows, best[1]] > best[2]
            grow(rows[~above], (*path, (names[best[1]], False, best[2])))
            grow(rows[above], (*path, (names[best[1]], True, best[2])))

    grow(np.arange(len(x)), ())
    return rules, fit


def lasso_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, rounds: int = 400) -> tuple[float, np.ndarray]:
    """Logistic regression with an absolute-value penalty, by accelerated proximal gradient steps."""
    w, bias, total = np.zeros(x.shape[1]), 0.0, weight.sum()
    step = 4.0 / (np.linalg.norm(x * np.sqrt(weight / total)[:, None], 2) ** 2 + 1.0)
    ahead, ahead_bias, pace = w, bias, 1.0
    for _ in range(rounds):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_bias, -35, 35))) - y) / total
        moved = ahead - step * (error @ x)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        new_bias = ahead_bias - step * error.sum()
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, ahead_bias = new + (pace - 1) / faster * (new - w), new_bias + (pace - 1) / faster * (new_bias - bias)
        w, bias, pace = new, new_bias, faster
    return bias, w


def fit_rules(x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 12, depth: int = 3,
              penalty: float = 0.0005) -> RuleEnsemble:
    """Learn a rule ensemble; both labels weigh the same in total.

    Each tree fits what the trees before it leave unexplained, so their paths
    differ.  Without rows of both labels the score is the labels' share.
    """
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        return RuleEnsemble(float(np.log(share / (1 - share))), ())
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    rules: dict[Rule, None] = {}
    margin = np.zeros(len(y))
    for _ in range(trees):
        found, fit = tree_paths(x, y - 1 / (1 + np.exp(-margin)), weight, names, depth)
        rules |= dict.fromkeys(found)
        margin = np.clip(margin + 2.0 * fit, -20, 20)
    column = {n: x[:, i] for i, n in enumerate(names)}
    held = np.ones((len(y), len(rules)))
    for i, rule in enumerate(rules):
        for name, above, threshold in rule:
            held[:, i] *= column[name] > threshold if above else column[name] <= threshold
    bias, weights = lasso_logistic(held, y, weight, penalty)
    return RuleEnsemble(float(bias), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 12_000) -> RuleEnsemble:
    """Fit the rules on at most ``sample_rows`` labelled documents, drawn by a hash of doc_id.

    The labels drawn are few enough to be sent to every executor, which then
    computes statistics for their documents alone.  Rows with a null doc_id or
    label teach nothing.
    """
    drawn = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .select("doc_id", F.col(label).cast("double").alias("_label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = rows.select("doc_id", "_label", F.struct(*[c.alias(n) for n, c in statistics(F.col("text")).items()]).alias("_stats"))
    named = features("_stats")
    table = rows.select("doc_id", "_label", *[c.alias(n) for n, c in named.items()]).toPandas()
    table = table.sort_values(["doc_id", *named]).drop(columns="doc_id").to_numpy(float)
    return fit_rules(table[:, 1:], table[:, 0], list(named))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, score: str = "score") -> DataFrame:
    """``docs`` with the probability that its text has label 1 in column ``score`` (null text: as an empty one)."""
    stats = F.struct(*[c.alias(n) for n, c in statistics(F.col("text")).items()])
    rows = docs.drop(score).withColumn("_stats", stats)
    return rows.withColumn(score, ensemble.score(features("_stats"))).drop("_stats")
