"""Approximate summaries with stated error bounds.

Quantiles use Spark's Greenwald-Khanna ``percentile_approx`` (relative rank
error 1/accuracy), distinct counts use HyperLogLog++.  Heavy hitters are
counted exactly with a partial aggregate, which is cheap because the reported
set is tiny and exact counts trivially meet any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error 1/QUANTILE_ACCURACY = 0.1%, well inside a 1% position bound.
QUANTILE_ACCURACY = 1000
# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01


def quantiles_by(
    rows: DataFrame, key: str, value, probs: dict[str, float], cast: str | None = None
) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``key``."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, p in probs.items():
        q = F.percentile_approx(value, p, QUANTILE_ACCURACY)
        aggs.append((q.cast(cast) if cast else q).alias(name))
    return rows.groupBy(key).agg(*aggs)


def approx_distinct(rows: DataFrame, col: str, name: str) -> DataFrame:
    return rows.agg(F.approx_count_distinct(col, DISTINCT_RSD).alias(name))


def heavy_hitters(rows: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total)
