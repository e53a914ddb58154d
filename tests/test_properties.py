"""Tokenizer and record splitting against small Python models on random strings."""

import random
import re

from pyspark.sql import functions as F
from heatwave.functions.wire import split_records


def model_tokens(line):
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def model_records(value):
    if value == "":
        return [""]
    parts = re.split(r"\r\n|\n|\r", value)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def random_strings(alphabet, n, max_len, seed):
    rng = random.Random(seed)
    out = {"", " ", "  ", "\n", "\r\n", "\r"}
    while len(out) < n:
        out.add("".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))))
    return sorted(out)


def test_records_match_model(spark):
    values = random_strings(["\n", "\r", "a", ",", " ", "1"], 1500, 7, seed=5)
    df = spark.createDataFrame([(s,) for s in values], "value STRING")
    got = {r.value: r.recs for r in df.select("value", split_records(F.col("value")).alias("recs")).collect()}
    bad = [s for s in values if got[s] != model_records(s)]
    assert not bad, [(s, got[s], model_records(s)) for s in bad[:5]]
