import os

import pytest

# Made-up documents: empty, null and blank texts, ties, copies, near copies, one very long text.
BASE = " ".join(f"word{i}" for i in range(60))
LONG = " ".join(f"w{i % 977}é{i % 13}" for i in range(30_000))
TEXTS = [None, "", "  \n\t", "one", "One", "a b c", BASE, BASE.upper(), BASE.replace("word59", "other"), BASE + " and some words more",
         "First line. Second sentence!\nAnother line\n\n  and   spaces  ", "日本語 のテキスト。 <|endoftext|> <s>", LONG, LONG + " end", "x" * 5000]


@pytest.fixture(scope="session")
def docs(spark):
    """Columns clash with names that operators use themselves."""
    rows = [(i * 3, t, ["b", "a", None, "c"][i % 4], "en", "own", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard string, position int").repartition(3)


@pytest.fixture(scope="session")
def texts():
    return {i * 3: t or "" for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
