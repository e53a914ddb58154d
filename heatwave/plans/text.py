"""Word-count queries over the text drops (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatwave.operators import sketches, text
from heatwave.sources.tables import read_table

HEAVY_WORD_SHARE = 0.001


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    return text.line_tokens(lines(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return text.word_count(lines(spark, root))


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return text.top_words(lines(spark, root), k)


def word_file_frequency(spark: SparkSession, root: str) -> DataFrame:
    return text.word_file_frequency(lines(spark, root))


def new_words_per_file(spark: SparkSession, root: str) -> DataFrame:
    return text.new_words_per_file(lines(spark, root))


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that best characterise each text file."""
    return text.file_keywords(lines(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens."""
    return sketches.approx_distinct(text.words(lines(spark, root)), "word", "distinct_words")


def approx_top_words(spark: SparkSession, root: str, share: float = HEAVY_WORD_SHARE) -> DataFrame:
    """Words holding at least ``share`` of all tokens."""
    return sketches.heavy_hitters(text.words(lines(spark, root)), "word", share)


def text_word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The application's main job: count the words of a folder of text files and
    write ``(word,count)`` lines to a new text folder (fails if it exists).

    Returns the written lines read back from ``output_dir``.
    """
    from heatwave.sources.files import text_files

    text.word_count_text(text_files(spark, input_dir)).write.mode("errorifexists").text(output_dir)
    return spark.read.text(output_dir)


def batch_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per file: the per-batch token count when each file is one batch."""
    return text.tokens_per_file(lines(spark, root))


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word count per file, starting from zero in every file."""
    return text.word_count_per_file(lines(spark, root))
