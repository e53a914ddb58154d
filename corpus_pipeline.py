"""From raw documents to packed training sequences.

Stages, each over all that the one before it kept:

1. ``quality``: documents that the learned rules score below 0.5 go.
2. ``near_duplicates``: one document of each group of similar ones stays.
3. ``mix``: documents are kept, repeated or left out until sources have their target weights.
4. ``pack``: the rest becomes pieces of training sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.llm import mixing, ngram_join, packing, quality_rules
from heatwave.llm.queries import tokenizer_file
from heatwave.llm.work import read_documents, send_package, written
from heatwave.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality rules accept, learned from the labelled ones among them."""
    ensemble = quality_rules.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.score_quality(docs, ensemble, "_score").where("_score >= 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group linked by 80% of their runs of five words."""
    send_package(spark)
    groups = ngram_join.similar_documents(docs, size=5, num=80, den=100)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes its words, to the nearest whole number."""
    taken = mixing.mix_sources(docs.select("doc_id", "source", "text")).where("size > 0")
    copies = taken.groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    repeated = docs.join(copies.where("_copies > 0"), "doc_id")
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids' place in the training sequences."""
    send_package(spark)
    pieces = packing.packed_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "start", "length", "doc_tokens"), 2048)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_similar), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each result written before the next stage reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
