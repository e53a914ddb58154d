"""Corpus queries over a folder of tables.

``documents`` holds doc_id, text, lang, source; ``labels`` some documents'
quality; ``embeddings`` vectors.  Each query covers its whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwave.llm import (cover_tree, hilbert, lexical, merkle, mixing, ngram_join, packing, quality_rules, slice_codes,
                          super_minhash, token_counts, token_files)
from heatwave.llm.work import read_documents, send_package
from heatwave.session import new_work_dir
from heatwave.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by a similarity of 85% or more on their runs of four words."""
    return ngram_join.similar_documents(read_documents(spark, root), size=4, num=85, den=100)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Merkle fingerprints of all documents and of copies with an edited second half."""
    return merkle.edited_fingerprints(read_documents(spark, root))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.packed_pieces(read_documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces, 2048)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2, 1 in turn, takes of each document."""
    return mixing.mix_sources(read_documents(spark, root)).drop("source")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of equal row counts along a Hilbert curve over language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")
    placed = hilbert.hilbert_shards(docs, ["lang", "source", "size"], ["text_crc32", "doc_id"], 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(read_documents(spark, root), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels; the rest is held out."""
    docs = read_documents(spark, root)
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    ensemble = quality_rules.learn_quality(docs, read_table(spark, root, "labels").where(third != 1))
    scored = quality_rules.score_quality(docs, ensemble)
    return scored.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to memory-mapped files and digest what the files hold."""
    folder = new_work_dir(spark, "tokens")
    parts = token_files.write_token_files(read_documents(spark, root), folder, tokenizer_file("byte_bpe_50k.json"), 2)
    found = token_files.read_token_files(parts, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten rows nearest to every hundredth embedding, by inner product over whole numbers."""
    send_package(spark)
    return cover_tree.nearest_rows(read_table(spark, root, "embeddings"), "vec_id % 100 = 0")


def ranked_benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    return lexical.ranked_documents(read_documents(spark, root), read_table(spark, root, "benchmark"))


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by a similarity of 85% or more on their runs of five words, one of each group kept."""
    return super_minhash.distinct_documents(read_documents(spark, root), size=5, num=85, den=100)


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors and a digest of the codebooks."""
    send_package(spark)
    codes, books = slice_codes.compress(read_table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label")
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    sums = sums.withColumnRenamed("label", "of_label")
    return codes.join(sums, codes["label"].eqNullSafe(sums["of_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
