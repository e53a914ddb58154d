"""Token counts of documents, without keeping any token."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwave.llm.encoders import PieceCounter, loaded, steps


def token_count(text: Column, model: str) -> Column:
    """Number of tokens of ``text`` (null: 0) as the library of ``model`` counts them.

    ``model`` is a ``sentencepiece`` .model or a ``tokenizers`` .json file that
    every executor can open.  Only lengths come back from the Python workers.
    """
    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = loaded(PieceCounter, model)
        for batch in batches:
            counts: list[int] = []
            for texts in steps(x.as_py() for x in batch):
                counts += counter.count(texts)
            yield pa.array(counts, pa.int64())

    return lengths(text)


def count_tokens(docs: DataFrame, model: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``) of every row.

    Null and empty texts have no bytes and no tokens.  Repeated rows are
    counted each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
